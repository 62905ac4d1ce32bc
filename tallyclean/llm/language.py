"""Language of documents by compression: the language whose sample text helps most is the one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.sources.tables import read_table

SAMPLES = 64  # documents that a language's dictionary is made of
DICTIONARY_BYTES = 1 << 17
PIECE = 1 << 13  # a long text is compressed in pieces, so that it leans on the dictionary and not on itself
UNDETERMINED = "und"


def dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Raw text of up to ``SAMPLES`` documents for each language in ``lang``, chosen by a hash of ``doc_id``."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLES))
    chosen = known.groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("lang", "doc_id")
    share = DICTIONARY_BYTES // SAMPLES
    # At most SAMPLES rows a language are chosen, so their list is sent to the texts and not the texts to it.
    rows = known.select("lang", "doc_id", F.substring("text", 1, share).alias("text")).join(F.broadcast(chosen), ["lang", "doc_id"])
    texts: dict[str, bytes] = {}
    for row in rows.dropDuplicates(["lang", "doc_id"]).orderBy("lang", "doc_id").collect():
        texts[row.lang] = texts.get(row.lang, b"") + row.text.encode() + b"\n"
    return texts


def predict(docs: DataFrame, texts: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """The language of whole texts: ``doc_id, lang_pred, score, confident``, one row for each row of ``docs``.

    A text is compressed once with each language's dictionary (see :func:`dictionaries`),
    and the smallest result names the language; of equal ones, the first by name.
    ``score`` is the chance of that language if each byte saved doubles the odds up to
    a cap, so it is 1 / number of languages for a tie.  ``confident`` is false where the
    runner-up needs less than ``least_margin`` more bytes: such a prediction should be rejected.

    A null text or one without a letter is ``und`` with a score of 0, and so is every text
    if no language was learnt.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

        names = sorted(texts)
        coders = []
        for name in names:
            made = ZstdCompressionDict(texts[name], dict_type=DICT_TYPE_RAWCONTENT)
            made.precompute_compress(level=3)
            coders.append(ZstdCompressor(dict_data=made, write_content_size=False, write_dict_id=False))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if not names or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                data = text.encode()
                parts = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = np.array([sum(len(coder.compress(part)) for part in parts) for coder in coders])
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                margin = (rest.min() - sizes[best]) / sizes[best] if len(rest) else 1.0
                odds = np.exp2(-np.minimum(sizes - sizes[best], 60.0))
                found.append((names[best], float(1 / odds.sum()), bool(margin >= least_margin)))
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "confident"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, confident boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from four fifths of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = predict(docs, dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")
