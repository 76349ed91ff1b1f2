"""Keyed change application: SCD type 1 and 2, deduplication, deletes and diffs.

A target is defined as a function of the whole change log, never merged
against its previous state, so late changes rewrite history correctly and a
replayed batch changes nothing. Changes are ordered by a sequence column and,
within one sequence value, by the remaining columns (greatest wins, NULL
lowest, text by code point). NULL key values form one group.

Physical shape: SCD 1 is a ``row_number() = 1`` window, which Spark turns into
a partial group limit before the shuffle, so repeated keys shrink map-side.
SCD 2 first collapses each (key, sequence) group to its kept row with a
partial group limit, so copies of a line (re-sent files, repeated lines)
shrink before any shuffle and a key's window group holds one row per
distinct sequence value, however many lines it has; the versioning windows
then share one exchange and one sort. ``precombine=False`` skips the first
step (one shuffle in all) for logs known to hold no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_AT = "__START_AT"
END_AT = "__END_AT"


def _desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str, order: Sequence[str] = ()) -> DataFrame:
    """SCD 1: the row with the greatest (sequence, *order) per key."""
    w = Window.partitionBy(*keys).orderBy(*_desc([sequence, *order]))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def scd1(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    order: Sequence[str] = (),
    exclude: Sequence[str] = (),
    deleted: str | Column | None = None,
) -> DataFrame:
    """SCD type 1 target: one row per key, the latest change.

    ``deleted`` marks delete events. They are ordered like any change, so a
    delete followed by a later change brings the key back; a key whose latest
    change is a delete is left out (the tombstone only lives in the log).
    """
    out = latest_per_key(df, keys, sequence, order)
    if deleted is not None:
        cond = F.expr(deleted) if isinstance(deleted, str) else deleted
        out = out.filter(~F.coalesce(cond, F.lit(False)))
    return out.drop(*exclude)


def dedup_changes(
    df: DataFrame, keys: Sequence[str], sequence: str, order: Sequence[str], copies: str | None = None
) -> DataFrame:
    """One change per key and sequence value: the greatest by ``order``.

    With ``copies`` set, also counts how many log rows each kept row stands for.
    """
    w = Window.partitionBy(*keys, sequence).orderBy(*_desc(order))
    out = df.withColumn("__rn", F.row_number().over(w))
    if copies:
        out = out.withColumn(copies, F.count(F.lit(1)).over(Window.partitionBy(*keys, sequence)))
    return out.filter("__rn = 1").drop("__rn")


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    order: Sequence[str],
    track: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    update_in_place: bool = False,
    precombine: bool = True,
    deleted: str | Column | None = None,
) -> DataFrame:
    """SCD type 2 history: one row per version.

    Per key and sequence value the greatest row by ``order`` is kept. A kept
    row opens a version when it is the key's first or its ``track`` columns
    differ null-safely from the previous kept row. ``__START_AT`` is the
    opening sequence, ``__END_AT`` the next version's start (NULL: current);
    intervals are half-open and tile time.

    By default a version carries its opening row's values. With
    ``update_in_place`` the untracked columns come from the version's last
    kept row instead (tracked values are equal across a version anyway).

    ``deleted`` marks delete events. A delete closes the open version and opens
    none; the next change reopens the key, even with the old values.
    """
    if deleted is not None and update_in_place:
        raise ValueError("update_in_place does not support delete events")
    track = list(track if track is not None else order)
    w = Window.partitionBy(*keys).orderBy(F.col(sequence).asc(), *_asc(order))
    tracked = F.struct(*[F.col(c) for c in track])

    if precombine:
        kept = keep_greatest(df, keys, sequence, order)
    else:
        nxt = F.lead(sequence).over(w)
        kept = df.withColumn("__next_seq", nxt).filter(
            F.col("__next_seq").isNull() | (F.col("__next_seq") != F.col(sequence))).drop("__next_seq")
    opens = (F.row_number().over(w) == 1) | ~tracked.eqNullSafe(F.lag(tracked).over(w))
    if deleted is not None:
        gone = F.coalesce(F.expr(deleted) if isinstance(deleted, str) else deleted, F.lit(False))
        kept = kept.withColumn("__gone", gone)
        opens = ~F.col("__gone") & (opens | F.lag("__gone").over(w))
    kept = kept.withColumn("__opens", opens)
    if deleted is not None:
        events = kept.filter("__opens OR __gone").withColumn(START_AT, F.col(sequence))
        return (events.withColumn(END_AT, F.lead(START_AT).over(w)).filter("__opens")
                .drop("__opens", "__gone", *exclude))
    if not update_in_place:
        versions = kept.filter("__opens").withColumn(START_AT, F.col(sequence))
    else:
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        kept = kept.withColumn(START_AT, F.max(F.when(F.col("__opens"), F.col(sequence))).over(run))
        kept = kept.withColumn("__closes", F.coalesce(F.lead("__opens").over(w), F.lit(True)))
        versions = kept.filter("__closes").drop("__closes")
    versions = versions.withColumn(END_AT, F.lead(START_AT).over(w))
    return versions.drop("__opens", *exclude)


def keep_greatest(df: DataFrame, keys: Sequence[str], sequence: str, order: Sequence[str]) -> DataFrame:
    """One row per (key, sequence): the greatest by ``order``, NULL lowest.

    A ``row_number() = 1`` window, which Spark runs with a partial group limit
    before its shuffle: copies and ties collapse map-side.
    """
    w = Window.partitionBy(*keys, sequence).orderBy(*_desc(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col(END_AT).isNull())


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at an instant: start <= t and (end NULL or end > t)."""
    return history.filter((F.col(START_AT) <= instant) & (F.col(END_AT).isNull() | (F.col(END_AT) > instant)))


def diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str] | None = None
) -> DataFrame:
    """Row changes between two versions of a keyed table.

    Full outer join on the keys (NULL keys match each other); each differing
    key is labelled insert, delete or update (some compared column differs
    null-safely). Returns keys, ``change_type`` and ``<col>_before`` /
    ``<col>_after`` for every compared column.
    """
    compare = list(compare if compare is not None else [c for c in after.columns if c not in keys])
    # Presence markers are structs of the row's own keys: never NULL for a row
    # that exists, NULL on the side an outer join fills in. (A literal marker
    # could be folded through the join.)
    b = before.select(*[F.col(k).alias(f"__bk_{i}") for i, k in enumerate(keys)],
                      *[F.col(c).alias(f"{c}_before") for c in compare],
                      F.struct(*[F.col(k) for k in keys]).alias("__in_before"))
    a = after.select(*[F.col(k).alias(f"__ak_{i}") for i, k in enumerate(keys)],
                     *[F.col(c).alias(f"{c}_after") for c in compare],
                     F.struct(*[F.col(k) for k in keys]).alias("__in_after"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"__bk_{i}").eqNullSafe(F.col(f"__ak_{i}"))
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (
        F.when(F.col("__in_before").isNull(), "insert")
        .when(F.col("__in_after").isNull(), "delete")
        .when(~same, "update")
    )
    key_cols = [F.coalesce(F.col(f"__bk_{i}"), F.col(f"__ak_{i}")).alias(k) for i, k in enumerate(keys)]
    out = j.select(*key_cols, change.alias("change_type"), *[F.col(f"{c}_before") for c in compare],
                   *[F.col(f"{c}_after") for c in compare])
    return out.filter(F.col("change_type").isNotNull())
