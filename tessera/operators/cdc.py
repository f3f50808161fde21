"""Change data capture over full table images.

A changelog is the data columns plus ``_change_type`` (``INSERT`` / ``DELETE``),
``_change_ordinal`` and ``_commit_snapshot_id``; an update is a DELETE plus an INSERT. Any
DataFrame with those three columns can be passed to the operators that take a changelog, so
a table format's own changelog view works as well as the image diffs computed here.

Image diffs are one aggregation: every history row of the versions in range is grouped by
all data columns with a count per version, and consecutive counts are subtracted. That is a
single scan and a single shuffle (with map-side partial counts) for any number of commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import null_safe_anti_join

CHANGE_TYPE = "_change_type"
CHANGE_ORDINAL = "_change_ordinal"
COMMIT_VERSION = "_commit_snapshot_id"
CHANGE_COLUMNS = (CHANGE_TYPE, CHANGE_ORDINAL, COMMIT_VERSION)
INSERT, DELETE = "INSERT", "DELETE"


def _data_columns(history: DataFrame, data_cols: Sequence[str] | None) -> list[str]:
    return list(data_cols) if data_cols else [c for c in history.columns if c != "version"]


def _check_versions(
    history: DataFrame, versions: Sequence[int], known_versions: Sequence[int] | None = None
) -> None:
    """Raise when a version is missing. With ``known_versions`` (for example from the commits
    table) that list is the reference, so a version whose image is empty still counts;
    without it the history itself is asked, with a filter the scan can prune on."""
    if known_versions is not None:
        present = {int(v) for v in known_versions}
    else:
        present = {
            int(r["version"])
            for r in history.filter(F.col("version").isin(list(versions))).select("version").distinct().collect()
        }
    missing = sorted(set(versions) - present)
    if missing:
        raise ValueError(f"versions {missing} are missing from the history")


def _empty_changelog(history: DataFrame, cols: list[str]) -> DataFrame:
    return history.select(
        *cols,
        F.lit(None).cast("string").alias(CHANGE_TYPE),
        F.lit(None).cast("int").alias(CHANGE_ORDINAL),
        F.lit(None).cast("bigint").alias(COMMIT_VERSION),
    ).limit(0)


def _diff_counts(
    history: DataFrame, versions: Sequence[int], cols: list[str], from_version: int
) -> DataFrame:
    counts = (
        history.filter(F.col("version").isin(list(versions)))
        .groupBy(*cols)
        .agg(*[F.count_if(F.col("version") == v).alias(f"_n{i}") for i, v in enumerate(versions)])
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(v).cast("bigint").alias("v"),
                (F.col(f"_n{i}") - F.col(f"_n{i - 1}")).alias("d"),
            )
            for i, v in enumerate(versions)
            if i > 0
        ]
    )
    changes = counts.select(*cols, F.explode(steps).alias("_s")).filter(F.col("_s.d") != 0)
    return changes.select(
        *cols,
        F.when(F.col("_s.d") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(CHANGE_TYPE),
        (F.col("_s.v") - F.lit(from_version) - 1).cast("int").alias(CHANGE_ORDINAL),
        F.col("_s.v").alias(COMMIT_VERSION),
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_s.d")))).alias("_copy"),
    ).drop("_copy")


def changelog_between(
    history: DataFrame,
    from_version: int,
    to_version: int,
    data_cols: Sequence[str] | None = None,
    known_versions: Sequence[int] | None = None,
) -> DataFrame:
    """Row-level changelog of every commit in ``(from_version, to_version]``.

    For each version v: DELETE rows are image v-1 minus image v and INSERT rows image v
    minus image v-1, as multisets over the data columns with NULL equal to NULL.
    ``_commit_snapshot_id`` is v and ``_change_ordinal`` is ``v - from_version - 1``.
    An inverted range or a version missing from the history raises; an empty range gives
    no rows.
    """
    cols = _data_columns(history, data_cols)
    if from_version > to_version:
        raise ValueError(f"inverted version range ({from_version}, {to_version}]")
    if from_version == to_version:
        return _empty_changelog(history, cols)
    versions = list(range(from_version, to_version + 1))
    _check_versions(history, versions, known_versions)
    return _diff_counts(history, versions, cols, from_version)


def net_changes_between(
    history: DataFrame,
    from_version: int,
    to_version: int,
    data_cols: Sequence[str] | None = None,
    known_versions: Sequence[int] | None = None,
) -> DataFrame:
    """The net effect of the commits in ``(from_version, to_version]``: the multiset
    difference of the two end images, read without the images in between. Rows changed and
    changed back inside the range vanish. Change columns name the last commit."""
    cols = _data_columns(history, data_cols)
    if from_version > to_version:
        raise ValueError(f"inverted version range ({from_version}, {to_version}]")
    if from_version == to_version:
        return _empty_changelog(history, cols)
    _check_versions(history, [from_version, to_version], known_versions)
    diff = _diff_counts(history, [from_version, to_version], cols, from_version)
    return diff.withColumn(CHANGE_ORDINAL, F.lit(to_version - from_version - 1).cast("int"))


def _check_changelog(changelog: DataFrame) -> list[str]:
    missing = [c for c in CHANGE_COLUMNS if c not in changelog.columns]
    if missing:
        raise ValueError(f"changelog lacks the change columns {missing}")
    return [c for c in changelog.columns if c not in CHANGE_COLUMNS]


def net_changes(changelog: DataFrame) -> DataFrame:
    """Collapse a multi-commit changelog to its net effect.

    Per distinct data row, INSERTs count +1 and DELETEs -1; a positive sum gives that many
    INSERT rows, a negative one that many DELETE rows, zero gives none. Change columns carry
    the row's latest commit.
    """
    cols = _check_changelog(changelog)
    sign = F.when(F.col(CHANGE_TYPE) == INSERT, 1).otherwise(-1)
    summed = changelog.groupBy(*cols).agg(
        F.sum(sign).alias("_n"),
        F.max(CHANGE_ORDINAL).alias(CHANGE_ORDINAL),
        F.max(COMMIT_VERSION).alias(COMMIT_VERSION),
    )
    return summed.filter(F.col("_n") != 0).select(
        *cols,
        F.when(F.col("_n") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(CHANGE_TYPE),
        CHANGE_ORDINAL,
        COMMIT_VERSION,
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_n")))).alias("_copy"),
    ).drop("_copy")


def effective_upserts(changelog: DataFrame, exclude_cols: Sequence[str] = ()) -> DataFrame:
    """INSERT rows not cancelled by a DELETE equal on every data column except
    ``exclude_cols`` (NULL equal to NULL).

    Set semantics: one such DELETE cancels every equal INSERT, and surviving duplicates stay.
    The output keeps the excluded columns and drops the change columns, so a row changed only
    in an excluded column gives nothing. Excluding every data column raises.
    """
    cols = _check_changelog(changelog)
    compare = [c for c in cols if c not in set(exclude_cols)]
    if not compare:
        raise ValueError("every data column is excluded; nothing is left to compare")
    inserts = changelog.filter(F.col(CHANGE_TYPE) == INSERT).select(*cols)
    deletes = changelog.filter(F.col(CHANGE_TYPE) == DELETE).select(*compare)
    return null_safe_anti_join(inserts, deletes, compare)


def deleted_keys(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of DELETE rows that no INSERT row re-inserts.

    Over a changelog alone a key that lost one of several identical rows also counts; when
    the images are at hand, ``deleted_keys_between`` gives only keys that are really gone.
    """
    _check_changelog(changelog)
    deleted = changelog.filter(F.col(CHANGE_TYPE) == DELETE).select(*keys).distinct()
    inserted = changelog.filter(F.col(CHANGE_TYPE) == INSERT).select(*keys)
    return null_safe_anti_join(deleted, inserted, keys)


def deleted_keys_between(
    history: DataFrame,
    from_version: int,
    to_version: int,
    keys: Sequence[str],
    known_versions: Sequence[int] | None = None,
) -> DataFrame:
    """Keys present in image ``from_version`` and absent from image ``to_version``.

    Unlike ``deleted_keys`` over a changelog, a key that only lost one of several identical
    rows is not reported, so a downstream delete never removes a live key. One aggregation
    by key over the two images, with map-side partial counts.
    """
    _check_versions(history, [from_version, to_version], known_versions)
    per_key = (
        history.filter(F.col("version").isin(from_version, to_version))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("version") == from_version).alias("_before"),
            F.count_if(F.col("version") == to_version).alias("_after"),
        )
    )
    return per_key.filter((F.col("_before") > 0) & (F.col("_after") == 0)).select(*keys)


def replay_changelog(base: DataFrame, changelog: DataFrame) -> DataFrame:
    """Apply a changelog to a base image as multisets: one copy removed per DELETE row, one
    added per INSERT row. A DELETE of a row that is not there raises."""
    cols = _check_changelog(changelog)
    signed = base.select(*cols, F.lit(1).alias("_d")).unionByName(
        changelog.select(*cols, F.when(F.col(CHANGE_TYPE) == INSERT, 1).otherwise(-1).alias("_d"))
    )
    counts = signed.groupBy(*cols).agg(F.sum("_d").alias("_n"))
    checked = counts.withColumn(
        "_n",
        F.when(F.col("_n") >= 0, F.col("_n")).otherwise(
            F.raise_error(F.lit("changelog deletes a row the image does not hold"))
        ),
    )
    return (
        checked.filter(F.col("_n") > 0)
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
        .drop("_copy")
    )


def multiset_difference_count(a: DataFrame, b: DataFrame) -> int:
    """Number of rows by which two DataFrames differ as multisets (0 when equal)."""
    cols = a.columns
    signed = a.select(*cols, F.lit(1).alias("_d")).unionByName(b.select(*cols, F.lit(-1).alias("_d")))
    diff = signed.groupBy(*cols).agg(F.sum("_d").alias("_n")).filter(F.col("_n") != 0)
    return int(diff.agg(F.coalesce(F.sum(F.abs("_n")), F.lit(0))).first()[0])
