"""Find credentials, and weak candidates only next to the other parts of a login.

Three patterns report by themselves: assigned secrets, cloud access
identifiers and long hexadecimal keys.  Weaker parts (short secrets, bare
key-like strings, user names, endpoints) mean little alone.  All parts of a
document are laid out by position and joined with those within one scope, a
gap of fixed length between the end of one part and the start of the next: a
weak secret is reported when an identifier or an endpoint lies in its scope,
and a weak identifier or endpoint when a secret does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.arrow import small_slices
from mercato.llm.stored import stored

SCOPE = 300

# Certain kinds: pattern, group that must be long enough, least length.
CERTAIN = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Weak kinds: pattern and the role of the part in a login.
WEAK = (
    ("key", r"""(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])""", "secret"),
    ("pass", r"""(?ai:\b(?:pass|pwd|pin|key)["'\x20]{0,2}[:=]\x20?["']?[^\s"',;]{4,})""", "secret"),
    ("user", r"""(?ai:\b(?:user|username|login|client_id|account)["'\x20]{0,2}[:=]\x20?["']?[A-Za-z0-9_.@-]{2,})""", "identity"),
    ("endpoint", r"""(?ai:\b(?:https?|ftp|ssh|postgres|mysql|mongodb|redis)://[^\s"'<>]{4,})""", "endpoint"),
)
ROLES = {"assign": "secret", "access": "identity", "hex": "secret"} | {kind: role for kind, _, role in WEAK}
ORDER = {kind: i for i, kind in enumerate(ROLES)}

_PART = "struct<kind:string,start:int,end:int>"


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    certain = [(kind, re.compile(pattern).finditer, group, least) for kind, pattern, group, least in CERTAIN]
    weak = [(kind, re.compile(pattern).finditer) for kind, pattern, _ in WEAK]
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for part in small_slices(batches):
        found = []
        for text in part.column(1).to_pylist():
            text = text or ""
            spans = [
                (kind, *m.span()) for kind, find, group, least in certain for m in find(text)
                if m.end(group) - m.start(group) >= least
            ]
            spans += [(kind, *m.span()) for kind, find in weak for m in find(text)]
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, shape)], ["doc_id", "parts"])


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """All reported spans of each document, with the certain ones marked.

    Returns doc_id and spans, an array of (start, kind order, kind, end,
    certain, near) sorted by position; near lists the roles that lie within
    ``scope`` code points of its ends and so support the span.  One row per input row;
    null and empty texts have no spans.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(
        docs.select(id_col, text_col)
        .mapInArrow(_parts, f"doc_id {kind}, parts array<{_PART}>")
        .withColumn("row", F.monotonically_increasing_id()),
        "credential-parts",
    )
    # Of the parts that start before a part, the one that ends last is nearest; of those after it, the one that starts first.
    before, after = (
        Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        for order in (F.asc("start"), F.desc("start"))
    )

    def within(name: str) -> Column:
        last_end = F.max(F.when(F.col("role") == name, F.col("end"))).over(before)
        next_start = F.min(F.when(F.col("role") == name, F.col("start"))).over(after)
        return (last_end >= F.col("start") - scope) | (next_start <= F.col("end") + scope)

    near = F.array_compact(F.array(*[F.when(within(name), F.lit(name)) for name in sorted(set(ROLES.values()))]))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), F.col("kind"))
    order = F.element_at(F.create_map(*[F.lit(x) for pair in ORDER.items() for x in pair]), F.col("kind"))
    certain = F.col("kind").isin([kind for kind, *_ in CERTAIN])
    linked = (
        rows.select("row", F.inline("parts"))
        .withColumn("role", role)
        .withColumn("near", near)
        .where(certain | (F.array_contains("near", "secret") & (F.size("near") > 1)))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("nth"), "kind", "end", certain.alias("certain"), "near"))).alias("spans"))
    )
    none = F.array().cast(linked.schema["spans"].dataType)
    return rows.join(linked, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
