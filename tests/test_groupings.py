"""Tests for the per-iteration shuffle size of community detection."""

from hashlib import sha256

from rookwatch.graph import communities
from tests.rows import game
from tests.test_network import collect_column_by_player, build_network


def get_shuffle_bytes(plan) -> int:
    """Return the shuffle bytes written by an executed plan, excluding cached inputs."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.longMetric("shuffleBytesWritten").value() if node_name == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


def test_iteration_shuffles_fewer_bytes_than_total_player_name_size(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffle_sizes = []
    iteration_boundaries = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_sizes.append(get_shuffle_bytes(df._jdf.queryExecution().executedPlan()))
        if "best" in df.columns:
            iteration_boundaries.append(len(shuffle_sizes))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    # Use hashes as synthetic player names so that they compress poorly.
    names = [sha256(str(i).encode()).hexdigest() for i in range(1000)]
    pairs = list(zip(names[::2], names[1::2]))
    communities_df = communities.detect_communities(
        build_network(spark, [game(*pair) for pair in pairs])
    )
    assert collect_column_by_player(communities_df, "community") == {
        name: min(pair) for pair in pairs for name in pair
    }
    assert (
        0
        < sum(shuffle_sizes[iteration_boundaries[0] : iteration_boundaries[1]])
        < sum(map(len, names))
    )
