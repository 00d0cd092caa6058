"""Format-preserving pseudonyms for personal data, in built-in functions only.

A value becomes a list of small numbers, each below its own radix: digits below
10, letters below 26, octets below 256, the day of a century as two factors.  A
keyed Feistel network adds to one half of the list a hash of the other half,
turn by turn.  Each turn can be undone, so different values of a format get
different pseudonyms, and equal values get the same one in every document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
CREDENTIAL = r"(?<![A-Za-z0-9])(?:(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?[A-Za-z0-9+/_-]{8,}|AKIA[A-Z0-9]{12,20}(?![A-Za-z0-9]))"
IBAN_COUNTRIES = {  # by length, so that a word or number behind an account is not read as its end
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, countries in IBAN_COUNTRIES.items()) + ")(?![A-Za-z0-9])"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:1[89]|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9]|[0-9][./-])(?:" + "|".join(
    rf"[0-3]?[0-9]{mark}[0-3]?[0-9]{mark}" for mark in (r"\.", "/", "-")) + r")(?:1[89]|20)[0-9]{2}(?![0-9]|[./-][0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
# Calling codes of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
# A card may stand among other numbers, such as its expiry date or security code.
NUMBERS = rf"(?<![0-9])[0-9](?:(?:[ -](?!{DATE}|{SSN}|{PHONE}))?[0-9]){{12,}}+"
CARD_FORMS = (  # the usual groups, then 19 digits in groups, then any groups
    r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}|(?:[ -][0-9]{3}){3})(?![0-9])))",
    r"(?<![0-9])(?=([0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}(?![0-9])))",
    r"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){12,18}(?![0-9])))")
ANY = "|".join((EMAIL, CREDENTIAL, IBAN, IPV4, DATE, SSN, PHONE, NUMBERS))


def _whole(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(values: Column, radices: Column, key: str) -> Column:
    """Permute a list of numbers, each staying below its radix."""
    half = F.floor(F.size(values) / 2)

    def turn(state: Column, r: Column) -> Column:
        first = r % 2 == 0
        other = F.array_join(F.transform(F.filter(state, lambda x, i: (i < half) != first), lambda x: x.cast("string")), ",")

        def shift(x: Column, i: Column, fixed: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), r.cast("string"), i.cast("string"), fixed), 256)
            added = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when((i < half) == first, (x + added) % F.get(radices, i)).otherwise(x)

        return _with(other, lambda fixed: F.transform(state, lambda x, i: shift(x, i, fixed)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, turn)


def _by_class(code: Column, digit: int, upper: int, lower: int, other: Column | int) -> Column:
    return F.when(code.between(48, 57), digit).when(code.between(65, 90), upper).when(
        code.between(97, 122), lower).otherwise(other)


def _permuted_text(value: Column, key: str) -> Column:
    """Digits become digits, letters letters of the same case; the rest stays."""

    def moved(codes: Column) -> Column:
        numbers = F.transform(codes, lambda c: (c - _by_class(c, 48, 65, 97, c)).cast("long"))
        new = _with(F.transform(codes, lambda c: _by_class(c, 10, 26, 26, 1)), lambda radices: feistel(numbers, radices, key))
        return F.array_join(F.zip_with(new, codes, lambda m, c: F.char(m + _by_class(c, 48, 65, 97, c))), "")

    return _with(F.transform(F.split(value, ""), F.ascii), moved)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, separators kept."""
    return _with(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(new, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), ""))


def _luhn_sum(digits: Column, odd: int) -> Column:
    """The Luhn sum; every second digit counts double, from the last but ``odd``."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * F.when(i % 2 == odd, 2).otherwise(1))
    return F.aggregate(numbers, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
    new = _with(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _refilled(value, new)).otherwise(value)


def _cards(numbers: Column, key: str) -> Column:
    """A row of numbers with the cards in it replaced.  A candidate that shares
    digits with a replaced card is no longer found in the row."""
    candidates = F.concat(*(F.regexp_extract_all(numbers, F.lit(form), F.lit(1)) for form in CARD_FORMS))
    return F.aggregate(candidates, numbers, lambda row, card: F.when(F.contains(row, card), F.replace(row, card, _card(card, key))).otherwise(row))


def _iban_rest(country: Column, check: Column, account: Column) -> Column:
    """The ISO 7064 remainder modulo 97 with letters read as 10 to 35."""
    chars = F.split(F.concat(account, country, check), "")
    return F.aggregate(chars, F.lit(0), lambda s, c: F.when(
        c.rlike("[0-9]"), (s * 10 + c.cast("int")) % 97).otherwise((s * 100 + F.ascii(c) - 55) % 97))


def _iban(value: Column, key: str) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substr(plain, F.lit(5), F.length(plain))
    new = _with(_permuted_text(account, f"{key}|iban"), lambda a: F.concat(
        country, F.lpad((98 - _iban_rest(country, F.lit("00"), a)).cast("string"), 2, "0"), a))
    spaced = _with(new, lambda n: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substr(
        n, F.length(F.replace(F.substr(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1)))), ""))
    return F.when(_iban_rest(country, F.substring(plain, 3, 2), account) == 1, spaced).otherwise(value)


def _numbers(value: Column, separator: str) -> Column:
    return F.transform(F.split(value, separator), lambda p: p.cast("long"))


def _joined(numbers: Column, separator: str) -> Column:
    return F.array_join(F.transform(numbers, lambda n: n.cast("string")), separator)


def _ipv4(value: Column, key: str) -> Column:
    octets = _numbers(value, r"\.")
    moved = feistel(octets, F.array_repeat(F.lit(256), 4), f"{key}|ipv4")
    return F.when(F.forall(octets, lambda o: o < 256), _joined(moved, ".")).otherwise(value)


def _ssn(value: Column, key: str) -> Column:
    """Issued numbers only: areas 001 to 899 without 666, no group 00 or serial 0000."""
    p = _numbers(value, "-")
    area = p[0] - F.when(p[0] > 666, 2).otherwise(1)
    moved = feistel(F.array(area, p[1] - 1, p[2] - 1), F.array(*map(F.lit, (898, 99, 9999))), f"{key}|ssn")
    new = _with(moved, lambda m: F.format_string(
        "%03d-%02d-%04d", m[0] + F.when(m[0] >= 665, 2).otherwise(1), m[1] + 1, m[2] + 1))
    return F.when(p[0].between(1, 899) & (p[0] != 666) & (p[1] > 0) & (p[2] > 0), new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Equal days get equal pseudonyms in every format.  The day comes before
    the month, unless only the other order gives a date."""
    p, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    month_first = p[1].cast("int") > 12
    day, month = F.when(month_first, p[1]).otherwise(p[0]), F.when(month_first, p[0]).otherwise(p[1])
    plain = F.concat_ws("-", p[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

    def written(new: Column) -> Column:
        n = F.split(new, "-")
        parts = F.when(month_first, F.array(n[1], n[2], n[0])).otherwise(F.array(n[2], n[1], n[0]))
        parts = F.transform(parts, lambda x: F.when(F.length(value) < 10, x.cast("int").cast("string")).otherwise(x))
        return F.concat(parts[0], mark, parts[1], mark, parts[2])

    iso = value.rlike("^[0-9]{4}")
    moved = _iso_date(F.when(iso, value).otherwise(plain), key)
    return _with(moved, lambda new: F.when(iso, new).when(F.try_to_date(plain, "yyyy-MM-dd").isNotNull(), written(new)).otherwise(value))


def _iso_date(value: Column, key: str) -> Column:
    """A day moves within its century, whose length is a product of two
    factors: 36,525 = 75 x 487 days from 2000, 36,524 = 92 x 397 before."""
    day = F.try_to_date(value, "yyyy-MM-dd")
    start = F.to_date(F.concat(F.substring(value, 1, 2), F.lit("00-01-01")))
    late = F.substring(value, 1, 2) == "20"
    wide, narrow = F.when(late, 487).otherwise(397), F.when(late, 75).otherwise(92)
    offset = F.date_diff(day, start).cast("long")
    moved = feistel(F.array(F.floor(offset / wide), offset % wide), F.array(narrow, wide), f"{key}|date")
    new = _with(moved, lambda m: F.date_add(start, (m[0] * wide + m[1]).cast("int")).cast("string"))
    return F.coalesce(new, value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, however the number is spaced."""
    code = F.regexp_extract(value, COUNTRY_CODE, 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refilled(rest, _permuted_text(_digits(rest), f"{key}|phone")))


def _email(value: Column, key: str) -> Column:
    """The domain stays."""
    at = F.instr(value, "@")
    return F.concat(_permuted_text(F.substr(value, F.lit(1), at - 1), f"{key}|email"), F.substr(value, at, F.length(value)))


def _credential(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, "^(?:AKIA|[A-Za-z_]+\\s?[=:]\\s?\"?)", 0)
    return F.concat(name, _permuted_text(F.substr(value, F.length(name) + 1, F.length(value)), f"{key}|credential"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a number that fails its format's check stays."""
    return (F.when(_whole(value, EMAIL), _email(value, key))
            .when(_whole(value, CREDENTIAL), _credential(value, key))
            .when(_whole(value, IPV4), _ipv4(value, key))
            .when(_whole(value, DATE), _date(value, key))
            .when(_whole(value, SSN), _ssn(value, key))
            .when(_whole(value, IBAN), _iban(value, key))
            .when(_whole(value, PHONE), _phone(value, key))
            .when(_whole(value, NUMBERS), _cards(value, key))
            .otherwise(value))


def pseudonymised(text: Column, key: str) -> Column:
    """The text with e-mail addresses, phone, card, account and social security
    numbers, IPv4 addresses, dates with four-digit years and credentials replaced by pseudonyms.

    Null stays null; texts without such values stay as they are.  Card and
    account numbers with a wrong check digit and impossible dates, addresses
    and numbers are not personal data and stay.
    """
    gaps, values = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.zip_with(gaps, values, lambda gap, v: F.concat(gap, F.coalesce(pseudonym(v, key), F.lit(""))))
    return F.when(text.rlike("[0-9@=:]"), F.array_join(new, "")).otherwise(text)
