from driftlog.plans.quotes import QUOTE_FIELDS, load_quotes


def test_quote_lines(spark):
    # made-up quote-feed lines for the test
    body = "Big Rail Co,27.55,27.25,26.91,27.55,26.20,26.91,26.92,22114263,589824680," + \
           ",".join(f"{100 + i},{26.9 - i / 100:.2f}" for i in range(10)) + ",2008-01-11,15:05:32"
    lines = [f'var hq_str_sh601006="{body}";', 'var hq_str_sz000001="Short,1,2";', "garbage"]
    rows = load_quotes(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert len(rows[0]) == 1 + len(QUOTE_FIELDS) + 2 == 35
    assert [r.line for r in rows] == lines
    good = rows[0]
    assert good.code == "sh601006" and good.name == "Big Rail Co" and str(good.open) == "27.550"
    assert good.volume == 22114263 and good.ask5_volume == 109 and good.time == "15:05:32"
    assert good.reject_reason is None
    assert rows[1].reject_reason and rows[2].reject_reason == "no quote code"
