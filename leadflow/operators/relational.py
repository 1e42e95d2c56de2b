"""Relational operators composed from DataFrame calls.

Top-1 per key is written as a grouped ``min`` over a struct whose leading
fields encode the sort order. It is an ordinary aggregation, so Spark adds a
partial aggregate before the shuffle: a key holding a third of all rows is
collapsed to one row per map task before any data moves, and no task ever
holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType


@dataclass(frozen=True)
class Order:
    """One sort key: a column, its direction and where its NULLs go."""

    column: str
    ascending: bool = True
    nulls_first: bool = True


def asc(c: str, nulls_first: bool = True) -> Order:
    return Order(c, True, nulls_first)


def desc(c: str, nulls_first: bool = False) -> Order:
    return Order(c, False, nulls_first)


def _order_fields(df: DataFrame, order: Sequence[Order]) -> tuple[list[Column], dict[str, str]]:
    """Struct fields that sort like ``order``, and the columns they carry unchanged.

    Spark compares struct fields in order, ascending with NULLs first, so an
    ascending NULLs-first key is its own field and also serves as the
    payload. Other keys get a NULL-position flag (false sorts first) and,
    when descending, a negated value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    carried: dict[str, str] = {}
    for i, o in enumerate(order):
        c = F.col(o.column)
        if o.ascending and o.nulls_first:
            fields.append(c.alias(f"_v{i}"))
            carried[o.column] = f"_v{i}"
            continue
        fields.append((c.isNotNull() if o.nulls_first else c.isNull()).alias(f"_n{i}"))
        if o.ascending:
            value = c
            carried[o.column] = f"_v{i}"
        elif isinstance(types[o.column], DateType):
            value = -F.unix_date(c)
        elif isinstance(types[o.column], NumericType):
            value = -c
        else:
            raise TypeError(f"descending order needs a date or number: {o.column}")
        fields.append(value.alias(f"_v{i}"))
    return fields, carried


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Every column not in ``keys`` is appended to the order in schema order,
    ascending with NULLs first, so the choice never depends on row order.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = [o.column for o in order]
    full = list(order) + [asc(c) for c in rest if c not in ordered]
    fields, carried = _order_fields(df, full)
    payload = [F.col(c).alias(f"_p_{c}") for c in rest if c not in carried]
    packed = F.struct(*fields, *payload)
    source = {c: carried.get(c, f"_p_{c}") for c in rest}
    return df.groupBy(*keys).agg(F.min(packed).alias("_row")).select(
        *keys, *[F.col("_row")[source[c]].alias(c) for c in rest]
    )


def unique_lookup(
    df: DataFrame,
    key: str | Column,
    attrs: Sequence[str],
    key_name: str | None = None,
    skip_empty_rows: bool = False,
) -> DataFrame:
    """Make a lookup unique on its key, keeping one whole row per key.

    Among rows of one key the attributes that sort first (ascending, NULLs
    first) win, so attributes are never mixed across rows. With
    ``skip_empty_rows`` rows whose attributes are all NULL are ignored.
    """
    name = key_name or (key if isinstance(key, str) else "key")
    k = F.col(key) if isinstance(key, str) else key
    src = df
    if skip_empty_rows:
        src = src.where(_any_not_null(attrs))
    return first_per_key(src.select(k.alias(name), *attrs), [name], [])


def _any_not_null(attrs: Sequence[str]) -> Column:
    out = F.lit(False)
    for a in attrs:
        out = out | F.col(a).isNotNull()
    return out


@dataclass(frozen=True)
class Lookup:
    """A unique lookup joined on ``fact_key`` = ``key`` to add ``attrs``."""

    table: DataFrame
    key: str
    fact_key: str
    attrs: Mapping[str, str]  # lookup column -> output name


def enrich(fact: DataFrame, lookups: Sequence[Lookup], guard_blank_keys: bool = False) -> DataFrame:
    """Star enrichment by left joins; the fact keeps its row count.

    Lookups must be unique on their key. Spark broadcasts a lookup when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join above it. With ``guard_blank_keys`` a NULL or
    blank fact key matches nothing.
    """
    from leadflow.functions.columns import trimmed

    keys = []
    for lk in lookups:
        fk = F.col(lk.fact_key)
        keys.append(F.when(trimmed(fk) != "", fk) if guard_blank_keys else fk)
    out = fact.select("*", *[k.alias(f"_jk{i}") for i, k in enumerate(keys)])
    for i, lk in enumerate(lookups):
        dim = lk.table.select(F.col(lk.key).alias(f"_jk{i}"), *[F.col(a).alias(n) for a, n in lk.attrs.items()])
        out = out.join(dim, f"_jk{i}", "left")
    return out.drop(*[f"_jk{i}" for i in range(len(lookups))])


def sort_by_date(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Order a whole result by a date column, for presentation and stored files.

    A global sort is a range shuffle; use it on results bounded by the
    calendar (a row per day or month), not on facts.
    """
    c = F.col(column)
    return df.orderBy(c.desc() if descending else c.asc())


# Copies of a joined row that one generated array stands for.
COPY_BATCH = 4096


def left_join_copies(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer join for a right side that may hold one row a very large number of times.

    Equal right rows are counted, which Spark starts before the shuffle, so
    they meet the left side as one row and are repeated after the join. The
    copies are made in batches, which keeps the generated arrays small. Each
    side is read once.
    """
    counted = right.groupBy(*right.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = left.join(counted, key, "left").withColumn("_copies", F.coalesce("_copies", F.lit(1).cast("long")))
    batches = F.sequence(F.lit(0).cast("long"), F.expr(f"(_copies - 1) div {COPY_BATCH}"))
    in_batch = F.least(F.lit(COPY_BATCH).cast("long"), F.col("_copies") - F.col("_batch") * COPY_BATCH)
    return (
        joined.withColumn("_batch", F.explode(batches))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_batch)))
        .drop("_copies", "_batch", "_copy")
    )


def next_later_time(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """For each distinct (key, ts): the key's next later ``ts`` as ``next_ts`` (NULL for its last).

    A window over each key would hold all of a key's rows in one task. Here
    the distinct times are range-partitioned on (key, ts), which splits a key
    with very many times across tasks; successors are found within each
    range partition, and only the first time of each (partition, key) is
    passed to the key's previous partition, a set bounded by the partition
    count. The partitioned times are checkpointed (to ``spark.checkpoint.dir``,
    which must be set) so that both uses see the same partition numbers, and
    the lineage is cut there.
    """
    times = (
        rows.select(key, ts).distinct().repartitionByRange(key, ts)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = times.withColumn(
        "next_ts", F.lead(ts).over(Window.partitionBy("_part", key).orderBy(ts))
    )
    firsts = times.groupBy("_part", key).agg(F.min(ts).alias("_first"))
    carried = firsts.withColumn(
        "_carry", F.lead("_first").over(Window.partitionBy(key).orderBy("_part"))
    ).select("_part", key, "_carry")
    return local.join(carried, ["_part", key], "left").select(
        key, ts, F.coalesce(F.col("next_ts"), F.col("_carry")).alias("next_ts")
    )
