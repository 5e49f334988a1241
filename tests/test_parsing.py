from pyspark.sql import functions as F

from reelscope.sources import catalog, feed


def lines_df(spark, lines, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_feed_line_rules(spark):
    # Made-up feed lines, one per rule.
    lines = ["userId,movieId,rating,timestamp", "", "   ", "1,2,4.0,100", " 3, 4 ,2 , 200", "5,6,4.5",
             "7;8;4.0;300", "x,8,4.0,300", "7,y,4.0,300", "7,8,NA,300", "7,8,,300", "7,8,5.5,300",
             "7,8,3.3,300", "7,8,4.0,300.0", "7,8,4.0,2017-01-05", "7,8,4.0,300,extra", "+9,-2,.5,4"]
    out = {r.line_no: r for r in feed.classify_feed_lines(lines_df(spark, lines)).collect()}
    status = {k: (v.status, v.reason) for k, v in out.items()}
    assert status[1] == ("skip", None) and status[2] == ("skip", None) and status[3] == ("skip", None)
    assert status[4] == ("valid", None) and status[5] == ("valid", None) and status[17] == ("valid", None)
    assert (out[5].user_id, out[5].item_id, out[5].rating, out[5].ts) == (3, 4, 2.0, 200)
    assert (out[17].user_id, out[17].item_id, out[17].rating) == (9, -2, 0.5)
    expected = {6: "field_count", 7: "field_count", 8: "bad_user", 9: "bad_item", 10: "bad_rating",
                11: "bad_rating", 12: "rating_range", 13: "rating_range", 14: "bad_ts", 15: "bad_ts",
                16: "field_count"}
    for line_no, reason in expected.items():
        assert status[line_no] == ("reject", reason), line_no


def test_feed_repeated_rows_count_once(spark):
    df = lines_df(spark, ["1,2,4.0,100"]).unionByName(lines_df(spark, ["1,2,4.0,100"]))
    assert feed.valid_rows(feed.classify_feed_lines(df)).count() == 1


def test_csv_fields(spark):
    # Made-up lines with quotes in odd places.
    expected = {'1,"Broken, The",Drama': ["1", "Broken, The", "Drama"],
                '1,"""Salt"" Summer (2017)",Drama|Fantasy': ["1", '"Salt" Summer (2017)', "Drama|Fantasy"],
                '1,"a"b,c': ["1", "ab", "c"], "1,x,": ["1", "x", ""], ',"",': ["", "", ""], 'a"b"': ['a"b"']}
    found = lines_df(spark, list(expected)).select("line", F.transform(
        catalog.csv_fields(F.col("line")), catalog.csv_value).alias("fields")).collect()
    assert {r.line: r.fields for r in found} == expected


def test_catalogue_lines(spark):
    # Made-up correction lines: header with a byte-order mark, a CR ending, bad ids and quotes.
    lines = ["\ufeffmovieId,title,genres", "10,Plain (2000),Drama\r", '11,"Comma, The (1999)",', "",
             '12,"Open quote (2014),Drama', "13,Too,many,fields", "abc,Title,Drama", ",Title,Drama",
             "14,  Spaced  ,Comedy"]
    out = {r.line_no: r for r in catalog.classify_catalog_lines(lines_df(spark, lines)).collect()}
    assert out[1].status == "skip" and out[4].status == "skip"
    assert (out[2].item_id, out[2].title, out[2].genres) == (10, "Plain (2000)", "Drama")
    assert (out[3].item_id, out[3].title, out[3].genres) == (11, "Comma, The (1999)", "")
    assert (out[5].status, out[5].reason) == ("reject", "unterminated_quote")
    assert (out[6].status, out[6].reason) == ("reject", "field_count")
    assert (out[7].reason, out[8].reason) == ("bad_id", "bad_id")
    assert out[9].title == "  Spaced  "


def test_blank_catalogue_lines_are_rejected(spark):
    out = catalog.classify_catalog_lines(lines_df(spark, ["", "\r", "  ", "movieId,title,genres\r"])).collect()
    assert {r.line_no: (r.status, r.reason) for r in out} == {
        1: ("skip", None), 2: ("skip", None), 3: ("reject", "field_count"), 4: ("skip", None)}


def test_carriage_returns_in_the_feed(spark):
    lines = ["userId,movieId,rating,timestamp\r", "\r", "1,2,4.0,100\r", "1\r,2,4.0,100"]
    out = {r.line_no: r for r in feed.classify_feed_lines(lines_df(spark, lines)).collect()}
    assert [out[i].status for i in range(1, 5)] == ["skip", "skip", "valid", "reject"]
    assert out[3].ts == 100 and out[3].line == lines[2] and out[4].reason == "bad_user"
