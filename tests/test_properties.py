"""Property tests of change capture and merge on small generated images, against
brute-force answers computed in plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import cdc, versions
from tessera.sinks.tables import merge_rows

ROW = st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.integers(0, 2))
IMAGE = st.lists(ROW, max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
COLS = ("id", "name", "val")


def _history(spark, images):
    rows = [(v, *r) for v, image in enumerate(images, start=1) for r in image]
    return spark.createDataFrame(rows, "version bigint, id int, name string, val int")


def _bag(df, cols=COLS):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(st.lists(IMAGE, min_size=3, max_size=3))
def test_replaying_the_changelog_gives_the_new_image(spark, images):
    history = _history(spark, images)
    log = cdc.changelog_between(history, 1, 3, known_versions=[1, 2, 3])
    assert _bag(cdc.replay_changelog(versions.image(history, 1), log)) == Counter(images[2])
    for v in (2, 3):
        step = log.filter(f"_commit_snapshot_id = {v}")
        ins = _bag(step.filter("_change_type = 'INSERT'"))
        dels = _bag(step.filter("_change_type = 'DELETE'"))
        assert ins == Counter(images[v - 1]) - Counter(images[v - 2])
        assert dels == Counter(images[v - 2]) - Counter(images[v - 1])


@SETTINGS
@given(st.lists(IMAGE, min_size=3, max_size=3))
def test_net_changes_equal_the_direct_diff(spark, images):
    history = _history(spark, images)
    summed = cdc.net_changes(cdc.changelog_between(history, 1, 3, known_versions=[1, 2, 3]))
    direct = cdc.net_changes_between(history, 1, 3, known_versions=[1, 2, 3])
    key = (*COLS, "_change_type")
    assert _bag(summed, key) == _bag(direct, key)


@SETTINGS
@given(IMAGE, IMAGE)
def test_effective_upserts_match_the_two_join_form(spark, old, new):
    history = _history(spark, [old, new])
    changes = cdc.net_changes_between(history, 1, 2, known_versions=[1, 2])
    got = _bag(cdc.effective_upserts(changes, ["val"]))
    inserts = Counter(new) - Counter(old)
    deletes = Counter(old) - Counter(new)
    cancelled = {(i, n) for (i, n, _v) in deletes}
    expected = Counter({r: c for r, c in inserts.items() if (r[0], r[1]) not in cancelled})
    assert got == expected


@SETTINGS
@given(IMAGE, st.lists(ROW, max_size=5, unique_by=lambda r: r[0]))
def test_merge_is_idempotent(spark, target_rows, source_rows):
    schema = "id int, name string, val int"
    target = spark.createDataFrame(target_rows, schema)
    source = spark.createDataFrame(source_rows, schema)
    once = merge_rows(target, source, ["id"])
    twice = merge_rows(once, source, ["id"])
    assert _bag(once) == _bag(twice)
    keys = {r[0] for r in source_rows}
    expected = Counter([r for r in target_rows if r[0] not in keys]) + Counter(source_rows)
    assert _bag(once) == expected
