"""Pseudonyms and learned scores.

All texts, names, numbers and labels here are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm.pseudonyms import feistel, pseudonymised
from cardflow.llm.quality import fit_quality, quality_score
from cardflow.llm.toxicity import WordClasses, clause_scores, fit_toxicity, toxicity_score
from cardflow.llm.trees import fit_boosted_trees
from tests.conftest import data_dir


def replaced(spark, *texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(pseudonymised(F.col("text"), "key")).collect()]


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_feistel_is_a_permutation(spark):
    n = spark.range(6 * 11)
    values = F.array((F.col("id") / 11).cast("long"), F.col("id") % 11)
    moved = n.select(feistel(values, F.array(F.lit(6), F.lit(11)), "k").alias("v"))
    assert moved.distinct().count() == 66 and moved.where("v[0] >= 6 or v[1] >= 11 or v[0] < 0").count() == 0


def test_values_keep_their_format_and_link(spark):
    card, spaced, iban = "4111111111111111", "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"
    a, b, c = replaced(spark, f"{card}, again {card}.", f"pay {spaced} ann.b7@mail.example 2024-02-29 10.0.0.7", f"{iban} +1 (017) 555-7713")
    first, second = a.rstrip(".").split(", again ")
    assert first == second != card and luhn(first) and len(first) == 16
    assert b[4:23].replace(" ", "") == first
    name, day, address = b[24:].split()
    assert name.endswith("@mail.example") and name != "ann.b7@mail.example" and name[3] == "." and name[5].isdigit()
    assert np.datetime64(day).astype(str) == day and day.startswith("20")
    assert all(0 <= int(o) < 256 for o in address.split("."))
    account, phone = c[:27], c[28:]
    plain = account.replace(" ", "")
    assert int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1 and account[4] == " "
    assert phone.startswith("+1 (") and phone[7:9] == ") " and phone != "+1 (017) 555-7713"


def test_what_fails_its_check_stays(spark):
    texts = [None, "", "plain text: no numbers", "4111111111111112", "2023-02-30", "999.1.1.1", "666-12-1234", "version 2.0, page 17", "x " * 50_000]
    assert replaced(spark, *texts) == texts


def test_neighbours_of_cards_and_accounts(spark):
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    new, = replaced(spark, card)
    new_spaced = " ".join(new[i:i + 4] for i in range(0, 16, 4))
    around = ["{} 12/27", "{} 123", "{}-12", "123 {}", "5678 {} 1227 123", "12 {} 999.1.1.1"]
    assert replaced(spark, *(a.format(card) for a in around)) == [a.format(new) for a in around]
    assert replaced(spark, *(a.format(spaced) for a in around)) == [a.format(new_spaced) for a in around]
    assert replaced(spark, f"{card} {card}") == [f"{new} {new}"]
    day, number = replaced(spark, "2027-12-31", "123-45-6789")
    assert replaced(spark, f"{card} 2027-12-31", f"{card} 123-45-6789") == [f"{new} {day}", f"{new} {number}"]
    for iban in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "BE68539007547034"):
        new, = replaced(spark, iban)
        assert new != iban and replaced(spark, f"{iban} EUR", f"{iban} 1250 EUR") == [f"{new} EUR", f"{new} 1250 EUR"]


def test_dates_of_all_formats_link(spark):
    iso, dots, slashes, short, wrong = replaced(spark, "1980-12-31", "31.12.1980", "12/31/1980 and 31/12/1980", "1-2-1980", "31.02.1980")
    year, month, day = iso.split("-")
    assert iso != "1980-12-31" and dots == f"{day}.{month}.{year}" and slashes == f"{month}/{day}/{year} and {day}/{month}/{year}"
    assert short != "1-2-1980" and short.count("-") == 2 and wrong == "31.02.1980"


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) & (x[:, 2] < 0.5)).astype(float)
    model = fit_boosted_trees(x[:1000], y[:1000])
    assert ((model.predict(x[1000:]) > 0.5) == y[1000:]).mean() > 0.97
    assert fit_boosted_trees(x[:0], y[:0]).predict(x[:3]).tolist() == [0.5] * 3


@pytest.mark.parametrize("label,fit,score,least", [("quality", fit_quality, quality_score, 0.95), ("toxic", fit_toxicity, toxicity_score, 0.9)])
def test_held_out_ranking(spark, label, fit, score, least):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit(docs, labels.where(~held), label)
    rows = docs.join(labels.where(held), "doc_id").select(label, score(F.col("text"), model).alias("s")).toPandas()
    ranks, good = rows["s"].rank(), rows[label] == 1
    auc = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > least


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you are an idiot. stupid scum, you moron."), (4, "x " * 50_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, none)).alias("q"),
                       toxicity_score(F.col("text"), fit_toxicity(docs, none)).alias("t")).orderBy("doc_id").collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in rows)
    assert rows[2].t > rows[0].t == rows[1].t


def test_context_changes_the_weight_of_an_insult():
    classes = WordClasses({"idiot": 1.0})
    plain, aimed, denied, told = (clause_scores(t, classes)[0] for t in (
        "What an idiot.", "You idiot.", "You are not an idiot.", "She said you idiot."))
    assert aimed > plain > denied and aimed > told
    assert clause_scores("Nice day. Thank you!", classes) == [] == clause_scores(None, classes)


def test_a_target_counts_before_and_after_a_threat():
    """Made-up threats."""
    after, before, none, denied, denied_before, told, twice = (sum(clause_scores(t, WordClasses({}))) for t in (
        "I will kill you.", "You, I will kill.", "Kill the lights.", "I will not kill you.", "You I will not kill.", "He wrote I will kill you", "I will kill you and you."))
    assert after == before == twice == 2.0 and none == 0.25
    assert denied == pytest.approx(denied_before) == pytest.approx(0.4) and told == pytest.approx(0.8)


def test_seed_words_count_without_labels():
    rng = random.Random(1)
    words = ["idiot", "tree", "moron", "lamp"]
    rng.shuffle(words)
    assert len(clause_scores(" ".join(words), WordClasses({"idiot": 1.0, "moron": 1.0}))) == 1


def test_one_phone_number_in_every_spelling(spark):
    """Made-up numbers."""
    spellings = ["+1 617 555 0123", "+16175550123", "+1 (617) 555-0123", "+1-617-555-0123"]
    new = replaced(spark, *spellings, "+442079460123", "+44 20 7946 0123")
    digits = ["".join(c for c in text if c.isdigit()) for text in new]
    assert len(set(digits[:4])) == 1 and digits[0] != "16175550123" and digits[4] == digits[5]
    assert all(d.startswith("1") for d in digits[:4]) and digits[4].startswith("44")
