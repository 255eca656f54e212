"""Tokens per section of a text, from one encoding of the whole text.

Encoding sections on their own would count other tokens than a model sees, since tokens reach
across line breaks. So the whole text is encoded once. A byte-level vocabulary loses nothing, so the
lengths of the tokens add up to their byte offsets, and a search over the sections' starts joins
tokens to sections. A token that crosses a border belongs to the section of its first byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from weekpanel.llm.text import slices

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's makers split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern cannot match a run of some hundred thousand blanks; from this length on, runs are encoded apart.
LONG_RUN = 10_000
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a whole text.

    The pattern takes a run of blanks as one piece, but leaves the last one to what follows. So long
    runs can be merged on their own, without the pattern, and give the same tokens.
    """
    parts, done = [], 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoder.encode_to_numpy(text[done : run.start()], disallowed_special=()))
        parts.append(np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32))
        done = end
    parts.append(encoder.encode_to_numpy(text[done:], disallowed_special=()))
    return np.concatenate(parts)


def section_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every row of ``docs`` (doc_id, text) and of its sections, the lines.

    ``n_tokens`` counts the whole text, ``sections`` each line in order (they add up to it), and
    ``n_crossing`` the tokens that reach into a later line. A line's break belongs to it. NULL and
    empty texts have no tokens and no sections. ``vocabulary`` is the path of a rank file, by default
    the one in the folder that TOKENIZER_DIR names; the driver reads it and sends it along.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = _encoder(ranks.value)
        for batch in batches:
            for texts in slices(batch.column("text")):
                n, crossing, sections = [], [], []
                for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                    data = texts.data[a:b]
                    size = lengths[encode(encoder, data.tobytes().decode("utf-8", "replace"))]
                    ends = np.cumsum(size)
                    breaks = np.flatnonzero(data[:-1] == 10) + 1
                    starts = np.concatenate([[0], breaks]) if b > a else breaks
                    first = np.searchsorted(starts, ends - size, "right") - 1
                    n.append(len(size))
                    crossing.append(int((np.searchsorted(starts, ends - 1, "right") - 1 > first).sum()))
                    sections.append(np.bincount(first, minlength=len(starts)) if len(starts) else first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.rows), pa.array(n, pa.int64()), pa.array(crossing, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                    ["doc_id", "n_tokens", "n_crossing", "sections"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, n_crossing long, sections array<long>")


def documents_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table by line."""
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
