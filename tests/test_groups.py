import random
import statistics
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.made_up import create_df
from tillfold.operators.groups import Groups
from tillfold.operators.joins import broadcast_if_small, null_safe_join
from tillfold.session import get_shared_dir


@pytest.mark.parametrize("by", [["shop"], []])
@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_small_and_large_group_paths_match_python_reference(request, session, by):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 1, 2, None]), name, rng.randint(-3, 6))
        for name in range(200)
    ]
    rows.append((3, 200, 5))
    df = create_df(
        request.getfixturevalue(session), rows, "shop bigint, name bigint, value bigint"
    )
    groups = Groups.of(df, by)
    result_df = (
        groups.with_running_totals(
            ["value", "name"], place=F.lit(1), so_far=F.col("value")
        )
        .with_shared_rank("rank", "value", position="place")
        .with_totals(size=F.count("*"))
        .with_twice_median("twice_median", "value", position="place", size="size")
        .select("name", "place", "so_far", "rank", "twice_median", "size")
    )

    expected = []
    for shop, name, value in rows:
        group = sorted((v, n) for s, n, v in rows if s == shop or not by)
        values, position = [v for v, _ in group], group.index((value, name)) + 1
        rank = int(
            statistics.mean(p for p, v in enumerate(values, start=1) if v == value)
        )
        expected.append(
            (
                name,
                position,
                sum(values[:position]),
                rank,
                2 * statistics.median(values),
                len(group),
            )
        )
    assert (groups.large is not None) == (session == "cramped")
    assert collect_sorted_rows(result_df) == expected


def test_skewed_group_of_ties_is_split_across_partitions(cramped):
    df = cramped.range(5000).selectExpr("1 AS shop", "0 AS value", "id")
    numbered = Groups.of(df, ["shop"]).with_position("place", ["value", "id"])
    for groups in (numbered, numbered.with_totals(size=F.count("*"))):
        partition_sizes = (
            groups.rows.withColumn("task", F.spark_partition_id())
            .toPandas()
            .value_counts("task")
        )
        assert partition_sizes.max() < 3500
    assert numbered.rows.where("place != id + 1").isEmpty()


def test_only_large_groups_are_split_out(cramped):
    assert (
        Groups.of(cramped.range(100).selectExpr("id div 2 AS shop"), ["shop"]).large
        is None
    )
    mixed = Groups.of(
        cramped.range(100).selectExpr("if(id < 97, id, NULL) AS shop"), ["shop"]
    )
    assert (mixed.small.count(), collect_sorted_rows(mixed.large)) == (
        97,
        [(None,)] * 3,
    )


@pytest.mark.parametrize(
    "session, strategy", [("spark", "BroadcastHashJoin"), ("cramped", "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_threshold(
    request, capsys, session, strategy
):
    spark = request.getfixturevalue(session)
    lookup_df = create_df(
        spark, [(1, "one"), (None, "none")], "key bigint, name string"
    )
    joined_df = null_safe_join(
        spark.range(3).selectExpr("nullif(id, 0) AS key"),
        broadcast_if_small(lookup_df),
        ["key"],
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == [(None, "none"), (1, "one")]


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"sparkContext.master": "yarn", "sparkContext.getCheckpointDir": lambda: None}
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )
