import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from panelcast.operators.ordering import running_totals
from tests.support import values

BLOCK_BOUNDARIES = [-(2**63), -1, 0, 2**16 - 1, 2**16, 2**40 - 1, 2**40, 2**63 - 1]
KEY_STRATEGY = st.tuples(st.integers(0, 1), st.integers(-(2**63), 2**63 - 1))


@given(st.dictionaries(KEY_STRATEGY, st.integers(0, 100)))
@example({(0, key): 3 for key in BLOCK_BOUNDARIES})
def test_running_totals_match_reference_sums(table, weights):
    df = table(
        [(*key, weight) for key, weight in weights.items()], "g int, id bigint, w int"
    )
    expected = [
        (
            group,
            key,
            sum(weight for (g, k), weight in weights.items() if g == group and k < key),
            sum(weight for (g, _), weight in weights.items() if g == group),
        )
        for group, key in sorted(weights)
    ]
    totals_df = running_totals(df, ["g"], "id", ["w"])
    assert values(totals_df, "g", "id", "w_before", "w_total") == expected


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(300_000).selectExpr("id", "int(id) * 7 - 99999 AS place", "1 AS w")
    totals_df = running_totals(df, [], "place", ["w"])
    assert totals_df.where("w_before = id AND w_total = 300000").count() == 300_000


def test_rejects_non_integer_order_column(table):
    with pytest.raises(TypeError, match="double"):
        running_totals(table([], "x double, w int"), [], "x", ["w"])
