"""Exact token counts of whole texts without tokenizing each text.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each
on its own, so a text's count is the sum of its pre-tokens' counts.  Those
come from two tiers: a compact table of frequent pre-tokens, broadcast to all
tasks, and a cache in each worker for the others, which encodes what it has
not seen in batches.  No pre-token is ever shuffled.

The cutting rule is only spelled out here for ASCII and Latin letters, where
every version of Unicode agrees.  A text with any other character, or with a
special token's string, is given to the tokenizer as a whole.  The frequent
table is a cache: it comes from a bounded sample and changes no count.

Null counts as empty, with no tokens.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes

FREQUENT = 20_000
SAMPLE = 1_000
CACHE = 300_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_BLANK = " \t\n\r\x0b\x0c"
_OTHER = re.compile(f"[^\\x20-\\x7e\t\n\r\x0b\x0c{_LETTERS[6:]}]")
_PRETOKENS = re.compile(
    f" ?[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^{_BLANK}{_LETTERS}0-9]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


def _load(model: str):
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def is_byte_level(model: str) -> bool:
    """Whether the tokenizer cuts texts by the rule spelled out here and encodes the pieces as they are."""
    spec = json.loads(model)
    cut = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space"))


def piece_encoder(model: str):
    """Encoder of single pre-tokens with the tokenizer's own merges; it is several times faster on short strings."""
    import tiktoken

    spec = json.loads(model)["model"]
    # Byte-level vocabularies write a byte as itself where it prints, and the rest as characters from 256 on.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    to_byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes([b]): b for b in range(256)}
    for merge in spec["merges"]:
        merged = bytes(to_byte[c] for c in ("".join(merge) if isinstance(merge, list) else merge.replace(" ", "")))
        ranks.setdefault(merged, len(ranks))
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class Counts:
    """Token counts of texts, from the frequent table, then the cache, then the tokenizer."""

    def __init__(self, model: str, frequent: dict[str, int]):
        self.tokenizer, self.frequent, self.known = _load(model), frequent, dict(frequent)
        self.by_piece = is_byte_level(model)
        self.encoder = piece_encoder(model) if self.by_piece else None
        self.special = [t["content"] for t in json.loads(model).get("added_tokens") or []]

    def of(self, texts: list[str]) -> list[int]:
        pieces, whole = [None] * len(texts), []
        for i, text in enumerate(texts):
            if not self.by_piece or _OTHER.search(text) or any(s in text for s in self.special):
                whole.append(i)
            else:
                pieces[i] = _PRETOKENS.findall(text)
        unseen = list(set().union(*(p for p in pieces if p)) - self.known.keys())
        if len(self.known) + len(unseen) > CACHE + len(self.frequent):
            self.known = dict(self.frequent)
            unseen = list(set().union(*(p for p in pieces if p)) - self.known.keys())
        self.known.update((t, len(self.encoder.encode_ordinary(t))) for t in unseen)
        counts = [sum(map(self.known.__getitem__, p)) if p else 0 for p in pieces]
        for i in whole:
            counts[i] = _lengths(self.tokenizer, [texts[i]])[0]
        return counts


def count_tokens(documents: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
                 frequent: int = FREQUENT, sample: int = SAMPLE) -> DataFrame:
    """One row per document: id, n_bytes and n_tokens. `tokenizer_json` is the tokenizer's definition as text."""
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    share = int(min(1.0, sample / max(rows.count(), 1)) * 1_000_000)
    seen = Counter()
    for r in (rows.where(F.pmod(F.xxhash64("id", F.lit("frequent")), F.lit(1_000_000)) < share)
              .select(F.substring("text", 1, 4000).alias("text")).toLocalIterator()):
        seen.update(_PRETOKENS.findall(r.text or ""))
    common = [t for t, n in seen.most_common(frequent) if n > 1 and not _OTHER.search(t)]
    spark = documents.sparkSession
    lengths = _lengths(_load(tokenizer_json), common)
    shared = spark.sparkContext.broadcast((tokenizer_json, dict(zip(common, lengths))))

    def run(batches):
        counts = Counts(*shared.value)
        for batch in batches:
            for part in textbytes.slices(batch, max_bytes=1 << 20):
                texts = pc.fill_null(part.column("text"), "")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pc.cast(pc.binary_length(texts), pa.int64()),
                     pa.array(counts.of(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", doc_id)
