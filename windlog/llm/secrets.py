"""Secrets in texts: assignments, access keys, hexadecimal strings, and random strings that tokenize badly.

A vocabulary of common character sequences spends few tokens on language and many on random strings. A string of
few characters per token is therefore reported as random, unless it is a digest of a known length, an identifier
made of words, or already found. Words beside a random string, as in a path, don't hide it: the string is also looked
for among the pieces between separators.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from windlog.llm.staging import documents_of

#: The kinds of finds, in the order in which finds with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A long run of the characters that keys are written in.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Fewest characters of a random string.
SHORTEST = 20
#: What stands between the separators of a candidate.
PIECE = re.compile(r"[A-Za-z0-9]+")
#: Digests: hexadecimal strings as long as MD5, SHA-1 and the SHA-2 family, and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
#: The form of identifiers and paths: letters with short numbers. Whether the letters are words is up to the vocabulary.
IDENTIFIER = re.compile(r"[+/_=-]*+(?:(?:[A-Za-z]{2,}+|[aAI])(?:\d{1,4}(?![0-9]))?[+/_=-]*+)++")
#: Words of an identifier, each in one case or capitalised.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Random letters and digits have about 1.5 characters per token, words of any of the tested languages over 2.
CHARS_PER_TOKEN = 1.9

#: How the vocabulary file splits text before it looks up tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Span = tuple[str, int, int]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _excess(strings: list[str], vocabulary: tiktoken.Encoding) -> float:
    """How many characters the strings lack for as many tokens of words; above 0 they tokenize like random strings."""
    return sum(CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(s)) - len(s) for s in strings)


def _is_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if len(string) < SHORTEST or len(set(string)) < 8 or DIGEST.fullmatch(string) or _excess([string], vocabulary) <= 0:
        return False
    # Numbers and separators take many tokens too, so the words of an identifier are judged without them.
    return not IDENTIFIER.fullmatch(string) or _excess(WORD.findall(string), vocabulary) > 0


def _random_stretches(pieces: list[Span], scores: list[float]) -> Iterator[list[Span]]:
    """Stretches of neighbouring pieces with the highest sums of scores, none of which grows by more neighbours."""
    stretches: list[tuple[int, int, float, float]] = []  # first piece, end, sums of all scores before and after
    total = lowest = 0.0
    for k, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        if before <= lowest:  # no earlier stretch can be joined with a later one
            yield from (pieces[i:j] for i, j, _, _ in stretches)
            stretches, lowest = [], before
        first, left = k, before
        while (at := next((n for n in reversed(range(len(stretches))) if stretches[n][2] < left), None)) is not None and stretches[at][3] < total:
            first, left = stretches[at][0], stretches[at][2]
            del stretches[at:]
        stretches.append((first, k + 1, left, total))
    yield from (pieces[i:j] for i, j, _, _ in stretches)


def _random_spans(text: str, start: int, end: int, vocabulary: tiktoken.Encoding) -> Iterator[Span]:
    """Random strings in a part of a text that has only the characters of keys."""
    if end - start < SHORTEST:
        return
    if _is_random(text[start:end], vocabulary):
        yield "random", start, end
        return
    pieces = [("random", *m.span()) for m in PIECE.finditer(text, start, end)]
    for stretch in _random_stretches(pieces, [_excess([text[s:e]], vocabulary) for _, s, e in pieces]):
        whole = ("random", stretch[0][1], stretch[-1][2])
        yield from (x for x in ([whole] if _is_random(text[whole[1]:whole[2]], vocabulary) else stretch) if _is_random(text[x[1]:x[2]], vocabulary))


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[Span]:
    """All finds in a text as (kind, start, end), by start and then kind; positions count characters."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(kind, *m.span()) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    known: list[tuple[int, int]] = []  # what is found already, without overlaps
    for _, s, e in sorted(found, key=lambda x: x[1]):
        if known and s <= known[-1][1]:
            known[-1] = known[-1][0], max(e, known[-1][1])
        else:
            known.append((s, e))
    k = 0
    for m in CANDIDATE.finditer(text):
        at = m.start()
        while k < len(known) and known[k][0] < m.end():
            s, e = known[k]
            if e > at:
                found += _random_spans(text, at, s, vocabulary)
                at = e
            if e > m.end():  # it may reach into the next candidate
                break
            k += 1
        found += _random_spans(text, at, m.end(), vocabulary)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scanner(path: str, redaction: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def redacted(text: str, spans: list[Span]) -> str:
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], redaction]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [find_secrets(t or "", vocabulary) for t in texts]
            columns = {name: batch.column(name) for name in batch.schema.names}
            if redaction is None:
                columns["text"] = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], pa.list_(span))
            else:
                columns["text"] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return scan


def scan_secrets(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Finds in each whole text: doc_id and ``spans``, an array of kind, start and end (exclusive) in characters.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the path of a file of token
    ranks that every worker can read. A null or empty text has no finds. Each input row gives one row, repeated
    ones too; an empty table gives none.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scanner(vocabulary, None), f"doc_id {kind}, text array<struct<kind: string, start: long, end: long>>",
    ).withColumnRenamed("text", "spans")


def redact_secrets(documents: DataFrame, vocabulary: str, redaction: str = "[secret]") -> DataFrame:
    """The same rows and columns with every find in ``text`` replaced; overlapping finds are replaced as one."""
    return documents.mapInArrow(_scanner(vocabulary, redaction), documents.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Secrets in all documents: counts by kind, and the finds as text with a digest of those the patterns give."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    found = scan_secrets(documents_of(spark, tables_dir), f"{folder}/byte_bpe_50k.tiktoken")
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {f"n_{kind}": (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long") for kind in KINDS}
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(c.alias(n) for n, c in count.items()),
                        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
