"""Secrets in source code, configuration and prose.

Three patterns are always reported: values assigned to a password, secret,
token or API key (``assign``), access key ids (``access``) and long runs of hex
digits (``hex``). An assignment-aware lexer adds ``literal`` spans: it reads
statements of source and configuration syntax (``name = "value"``,
``"name": 'value'``, ``name := value``, ``name => value``) as pairs of a name and
a literal or another name, follows constants through names to the literal they
stand for, and scores each literal by every name it reaches. A literal that
always-reported spans cover from end to end is not listed again; one that they
only touch is, so that the spans together hold the whole value.

Offsets are code points, ends exclusive. Defined cases: a null text counts as
empty; a text without secrets has an empty list; texts are read whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_HINTS = ("passw", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"[:=]")
_STATEMENT = re.compile(r"""
    (?<![A-Za-z0-9_.-])[0-9.-]*+                # a run of letters, digits, dots and dashes is tried once
    ([A-Za-z_][A-Za-z0-9_.-]*+)["']?            # the name
    [ \t]*+(?::=|=>|[:=])[ \t]*+                # assigned
    (?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]]+))  # a quoted literal, or a bare one or a name
""", re.VERBOSE)
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*\Z")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How strongly a part of a name says that its value is a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "pass": 0.6, "auth": 0.5, "key": 0.5, "private": 0.5, "access": 0.5,
    "api": 0.5, "encryption": 0.5, "signing": 0.5, "session": 0.3, "bearer": 0.6,
}
_VARIABLE = re.compile(r"\$[A-Za-z_]\w*(?:(?:->|::|\.)\w+)*")
#: Values that only keep a place: a field of a template, an environment variable, a mask, a word for nothing.
_FIELD = re.compile(r"[$#]?\{{1,2}\s?[\w.-]*\s?\}{1,2}|\$[A-Z_][A-Z0-9_]*|<[\w .:-]*>|<%[^<>]*%>|%\w+%|%\(\w+\)s"
                    r"|[xX*._-]+|(?i:none|null|true|false|undefined)")
_FILL_IN = re.compile(r"(?i)your|example|placeholder|change[ _-]?(?:me|this)")
_FILL_IN_WORDS = re.compile(r"(?i)(?:(?:your|example|placeholder|change|me|this|my|the|here|enter|insert|replace|with|please|goes|value"
                            r"|api|app|auth|access|client|user|db|database|private|secret|password|passphrase|passwd|pwd|token|key"
                            r"|credentials?)[ _.-]*)++")


def name_score(name: str) -> float:
    """Sum of the weights of the parts of a name (split at case changes, digits and punctuation)."""
    return sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in _NAME_PARTS.findall(name))


def is_placeholder(value: str) -> bool:
    """Whether ``value`` as a whole only keeps the place of a value (``${NAME}``, ``<name>``, ``your-api-key``)."""
    return bool(_FIELD.fullmatch(value) or _FILL_IN.search(value) and _FILL_IN_WORDS.fullmatch(value))


def assigned_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """(name, start, end) for each literal of ``text`` and each name it is assigned to, directly or through constants.

    A name stands for what was last assigned to it before the place where it is used, or else for what is assigned next.
    A bare word to which nothing is assigned is a literal itself, unless it is called, indexed, a ``$variable`` or named
    like what it is assigned to (``self.pwd = pwd``).
    """
    assigned: list[tuple[str, str | None, tuple[int, int]]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)
    done = 0
    for operator in _OPERATOR.finditer(text):
        if operator.start() < done:
            continue
        begin, end = text.rfind("\n", done, operator.start()) + 1 or done, text.find("\n", operator.start())
        done = len(text) if end < 0 else end
        for found in _STATEMENT.finditer(text, begin, done):
            bare, source = found[4], None
            if bare and text[found.end():found.end() + 1] in ("(", "["):
                source = ""
            elif bare and (_NAME.match(bare) or _VARIABLE.fullmatch(bare)):
                source = bare.removeprefix("$")
            places[found[1]].append(len(assigned))
            assigned.append((found[1], source, found.span(next(g for g in (2, 3, 4) if found[g] is not None))))
    reached: list[tuple[int, int] | None] = [None] * len(assigned)
    followed = [False] * len(assigned)
    for at in range(len(assigned)):
        path = []
        while not followed[at]:
            followed[at] = True
            path.append(at)
            name, source, span = assigned[at]
            if source in places:
                at = places[source][max(bisect_left(places[source], at) - 1, 0)]
            elif source is None or source and text[span[0]] != "$" and source.split(".")[-1] != name.split(".")[-1]:
                reached[at] = span
        for step in path:
            reached[step] = reached[at]
    for (name, _, _), span in zip(assigned, reached, strict=True):
        if span:
            yield name, *span


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, those that overlap or meet joined into one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def secret_spans(text: str, threshold: float = 1.0, min_length: int = 6) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and then kind."""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        known, added = merged(s[1:] for s in spans), set()
        for name, start, end in assigned_literals(text):
            if (end - start >= min_length and name_score(name) >= threshold
                    and not is_placeholder(text[start:end]) and not any(a <= start and end <= b for a, b in known)):
                added.add(("literal", start, end))
        spans += added
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is a list of (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t.as_py() or "")]
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact_text(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with each secret replaced by ``mark``; overlapping spans become one."""
    out, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with secrets replaced in ``text_col`` and ``length_col``, if there, brought up to date."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text, na_action="ignore")

    columns = docs.columns
    docs = docs.withColumn(text_col, redact(F.col(text_col)))
    if length_col in columns:
        docs = docs.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return docs.select(columns)


def find_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in each document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [count(kind) for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *counts[:3], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), counts[3])
