from assaylake.functions.loops import position_mask_sql, repeat_until_sql
from tests.comparison import assert_same_rows
from tests.rows import make_df


def test_repeat_until_exits_early_despite_large_iteration_limit(spark):
    df = make_df(
        spark,
        "goal int, most int",
        [(0, 0), (5, 2**31 - 1), (40, 2**31 - 1), (300, 300)],
    )
    loop_sql = repeat_until_sql(
        "n", start="0", step="n + 1", done="n = goal", most="most", finish="-n"
    )
    assert_same_rows(df.selectExpr(loop_sql), [(0,), (-5,), (-40,), (-300,)])


def test_position_mask_marks_listed_positions(spark):
    df = make_df(spark, "listed array<int>", [([2, 0, 2],), ([],), (None,)])
    assert_same_rows(
        df.selectExpr(position_mask_sql("listed", "3")),
        [([True, False, True],), ([False] * 3,), (None,)],
    )
