"""Token ids in length-delimited binary record files, with an offset index.

A file is a row of records framed as in TFRecord files: the length of the data
(64 bits), its masked CRC-32C, the data, the data's masked CRC-32C, all little
endian.  The data is the document id (64 bits), the bytes per token id
(32 bits) and the token ids.  The index table holds the file and offset of every record, so a reader
can fetch records in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardflow.llm.words import RecentWords, end_to_end, text_parts

CRC_BLOCK = 1024
MASK = 0xA282EAD8
INDEX = "doc_id long, file string, offset long, n_tokens long"


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the checksum of a block, by its distance from the
    end, and how one block of zeros moves each byte of the checksum."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0x82F63B78), byte >> 1)
    from_end = np.empty((CRC_BLOCK, 256), np.uint32)
    from_end[0] = byte
    for i in range(1, CRC_BLOCK):
        from_end[i] = from_end[i - 1] >> 8 ^ byte[from_end[i - 1] & 255]
    state = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(CRC_BLOCK):
        state = state >> 8 ^ byte[state & 255]
    return from_end[::-1].ravel(), state


BY_PLACE, SHIFTED = _crc_tables()
BY_BYTE = BY_PLACE[-256:].tolist()
PLACES = np.arange(0, 256 * CRC_BLOCK, 256)  # where the row of each place of a block starts


def crc32c(data: bytes) -> int:
    """The CRC-32C (Castagnoli) of some bytes, a block at a time."""
    if len(data) < 16:  # too short for blocks to pay
        crc = 0xFFFFFFFF
        for b in data:
            crc = crc >> 8 ^ BY_BYTE[crc & 255 ^ b]
        return crc ^ 0xFFFFFFFF
    raw = np.frombuffer(data, np.uint8).copy()
    raw[:4] ^= 255
    first = len(raw) % CRC_BLOCK
    crc = int(np.bitwise_xor.reduce(BY_PLACE.take(PLACES[CRC_BLOCK - first:] + raw[:first]))) if first else 0
    for start in range(first, len(raw), CRC_BLOCK):
        moved = SHIFTED[0][crc & 255] ^ SHIFTED[1][crc >> 8 & 255] ^ SHIFTED[2][crc >> 16 & 255] ^ SHIFTED[3][crc >> 24]
        crc = int(moved ^ np.bitwise_xor.reduce(BY_PLACE.take(PLACES + raw[start:start + CRC_BLOCK])))
    return crc ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """The checksum rotated and shifted, so that checksums of data that holds
    checksums stay useful."""
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*shown}))}


BYTE_LETTERS = _byte_letters()


def in_byte_letters(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


def frame(data: bytes) -> bytes:
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked(crc32c(size))), data, struct.pack("<I", masked(crc32c(data)))))


def unframe(raw: memoryview, offset: int) -> bytes:
    """The data of the record at ``offset``; a wrong checksum is an error."""
    size = bytes(raw[offset:offset + 8])
    data = bytes(raw[offset + 12:offset + 12 + struct.unpack("<Q", size)[0]])
    want = struct.unpack_from("<I", raw, offset + 8) + struct.unpack_from("<I", raw, offset + 12 + len(data))
    if want != (masked(crc32c(size)), masked(crc32c(data))):
        raise ValueError(f"damaged record at offset {offset}")
    return data


class CachedTokenizer:
    """Encodes texts with a byte-level BPE tokenizer whose split pattern starts
    a new token before a space that a visible character follows.  Texts are cut
    there, and words seen before are not encoded again.

    Words are kept by their text; those with no space before them, as the first
    of a text, by a tuple of it."""

    CUT = re.compile(r" (?=\S)")
    UNEVEN = r"(^| )([\x00-\x20\x7f-\x{a0}\pZ]|$)"  # where a cut at every space may be wrong
    PARTS = re.compile(r"(?<=[^\W\d_])(?=\W)(?! )|(?<=\S\n)(?=\S)")  # after letters, and after a single end of line

    def __init__(self, serialized: str, most: int = 1_000_000):
        self.tokenizer, self.words = Tokenizer.from_str(serialized), RecentWords(most)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.opens = np.zeros(size, bool)  # tokens that start with a space
        self.opens[[i for t, i in self.tokenizer.get_vocab().items() if t[0] == "Ġ"]] = True
        splits = self.tokenizer.pre_tokenizer
        # This pattern parts letters from all that follows, so new words need it only for their other parts.
        self.by_letters = self.tokenizer.normalizer is None and isinstance(splits, ByteLevel) and splits.use_regex and not splits.add_prefix_space
        self.model = self.tokenizer.model

    def encode(self, texts: list[str] | pa.Array) -> list[bytes | memoryview]:
        """The ids of every text, in bytes of ``dtype``."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        self.words.turn()
        marked = pc.match_substring(texts, "<|")  # may spell a special token, so the text stays whole
        uneven = pc.and_not(pc.match_substring_regex(texts, self.UNEVEN), marked)
        even = pc.invert(pc.or_(marked, uneven))
        cut = [self.CUT.split(text) for text in texts.filter(uneven).to_pylist()]
        found = [ids.tobytes() for ids in self._ids(texts.filter(marked).to_pylist())]
        found += self._joined(pa.array(cut, pa.list_(pa.large_string()))) + self._joined(pc.split_pattern(texts.filter(even), " "))
        out = [b""] * len(texts)
        for n, ids in zip(np.concatenate([np.flatnonzero(rows) for rows in (marked, uneven, even)]).tolist(), found, strict=True):
            out[n] = ids
        return out

    def _joined(self, split: pa.ListArray) -> list[memoryview]:
        """The ids of texts that are cut into words."""
        coded, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        words, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        first = [(words[n],) for n in which[bounds[:-1]].tolist()]
        which[bounds[:-1]] = np.arange(len(words), len(words) + len(first))
        words += first
        return end_to_end(self.words.results(words, self._learn), which, bounds)

    def _learn(self, fresh: set[str | tuple[str]]) -> None:
        known, width, tokenize = self.words.newer, self.dtype.itemsize, self.model.tokenize
        parted = {}
        if self.by_letters:
            for word in fresh:
                text = word if isinstance(word, str) else word[0]
                if not text.isalpha() and len(parts := self.PARTS.split(text)) > 1:
                    parted[word] = [parts[0] if isinstance(word, str) else (parts[0],), *((p,) for p in parts[1:])]
            fresh = fresh.difference(parted) | self.words.unknown(chain.from_iterable(parted.values()))
        names, together, single, ids, ends = [], [], [], [], [0]
        for word in fresh:
            spaced = isinstance(word, str)
            text = word if spaced else word[0]
            if self.by_letters and text.isalpha():
                text = text if text.isascii() else in_byte_letters(text)
                ids += [t.id for t in tokenize("Ġ" + text if spaced else text)]
                names.append(word)
                ends.append(len(ids))
            elif spaced and " " not in text:
                together.append(word)
            else:
                single.append(word)
        raw = np.array(ids, self.dtype).tobytes()
        known.update((w, raw[a * width:b * width]) for w, a, b in zip(names, ends, ends[1:]))
        for start in range(0, len(together), 5_000):
            some = together[start:start + 5_000]
            ids = self._ids(["".join(" " + w for w in some)])[0]
            cuts, raw = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)], ids.tobytes()
            known.update((w, raw[a * width:b * width]) for w, a, b in zip(some, cuts, cuts[1:], strict=False))
        found = self._ids([w[0] if isinstance(w, tuple) else " " + w for w in single])
        known.update((w, ids.tobytes()) for w, ids in zip(single, found))
        known.update([(w, b"".join([known[p] for p in parts])) for w, parts in parted.items()])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def shared_tokenizer(serialized: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it knows."""
    return CachedTokenizer(serialized)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text", file_bytes: int = 32 << 20) -> DataFrame:
    """Encode every text, add ``end_id`` and write the records in ascending id
    order to files of about ``file_bytes`` under ``folder``, which all machines
    share.  ``tokenizer`` is the tokenizer's own JSON.

    File names follow the order of the documents.  A task writes to names of
    its attempt and the index lists only those of attempts that ended, so lost
    or repeated tasks do no harm.  Null texts are empty and hold the end id
    alone; repeated rows become repeated records; rows without an id come
    first, as id -1.  Returns the index, stored beside the files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        encoder, attempt, out, name = shared_tokenizer(tokenizer), uuid.uuid4().hex[:12], None, ""
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        number = 0
        for batch in batches:
            for some in text_parts(batch, batch["text"]):
                rows, texts = [], pc.fill_null(some["text"].cast(pa.large_string()), "")
                for doc, part, ids in zip(some["id"].to_pylist(), some["part"].to_pylist(), encoder.encode(texts)):
                    if out is None or out.tell() >= file_bytes:
                        if out is not None:
                            out.close()
                        name, number = f"{part:06d}-{number:06d}-{attempt}.rec", number + 1
                        out = store.open_output_stream(f"{root}/{name}")
                    rows.append((doc, name, out.tell(), len(ids) // width + 1))
                    out.write(frame(b"".join((struct.pack("<qI", doc, width), ids, end))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "file", "offset", "n_tokens"])
        if out is not None:
            out.close()

    ordered = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    store, root = _store(folder)
    store.create_dir(root)
    index = ordered.select("id", "text", F.spark_partition_id().alias("part")).mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back, each file in one go.

    Returns doc_id, start (the tokens of all records before this one), n_tokens
    and tokens (binary: the ids as 32-bit numbers).  Where a file starts comes
    from the index, of which one row per file passes through a single task.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"].tolist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    raw, offset, rows = memoryview(file.read()), 0, []
                while offset < len(raw):
                    data = unframe(raw, offset)
                    doc, width = struct.unpack_from("<qI", data)
                    tokens = np.frombuffer(data, f"<u{width}", offset=12)
                    rows.append((doc, start, len(tokens), tokens.astype("<u4").tobytes()))
                    start, offset = start + len(tokens), offset + len(data) + 16
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "tokens"])

    files = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInPandas(read, "doc_id long, start long, n_tokens long, tokens binary")
