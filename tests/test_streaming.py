import os

from reelscope.sources import feed
from reelscope.streaming import feed_stream as fs
from tests.conftest import ratings_df


def write_file(root, delivery, name, lines, mtime):
    folder = os.path.join(root, delivery)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


# Made-up feed files: a header, valid and invalid lines, a re-delivered file.
FILE_A = ["userId,movieId,rating,timestamp", "1,10,4.0,1483300000", "2,10,5.0,1483300100", "bad line",
          "1,10,4.0,1483300000"]
FILE_B = ["userId,movieId,rating,timestamp", "3,11,2.5,1400000000", "", "4,12,6.0,1483300200",
          "3,11,3.0,1483300300"]
FILE_C = ["userId,movieId,rating,timestamp", "5,13,1.0,1483400000"]


def batch_truth(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    return feed.classify_feed_lines(df)


def test_stream_ingest_survives_restart_and_redelivery(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    write_file(landing, "d1", "a.csv", FILE_A, 1_000_000)
    fs.ingest(fs.csv_lines(spark, landing, 1), out, ckpt)
    write_file(landing, "d1", "b.csv", FILE_B, 1_000_100)
    write_file(landing, "d2", "a.csv", FILE_A, 1_000_200)
    write_file(landing, "d2", "c.csv", FILE_C, 1_000_300)
    fs.ingest(fs.csv_lines(spark, landing, 1), out, ckpt)
    fs.ingest(fs.csv_lines(spark, landing, 1), out, ckpt)
    truth = batch_truth(spark, [("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", FILE_C)])
    got = sorted(map(tuple, fs.ingested_valid(spark, out).collect()))
    assert got == sorted(map(tuple, feed.valid_rows(truth).collect()))
    rejects = sorted(map(tuple, fs.ingested_rejects(spark, out).collect()))
    assert rejects == sorted(map(tuple, feed.rejected_rows(truth).collect()))
    audit = {r.file_name: r for r in fs.audit(spark, out).collect()}
    assert audit["a.csv"].delivered == 2 and audit["b.csv"].delivered == 1
    assert (audit["b.csv"].n_lines, audit["b.csv"].n_valid, audit["b.csv"].n_rejected,
            audit["b.csv"].n_skipped) == (5, 2, 1, 2)


def test_stateful_views_match_batch(spark, scratch):
    landing = f"{scratch}/landing"
    write_file(landing, "d1", "a.csv", FILE_A, 1_000_000)
    write_file(landing, "d1", "b.csv", FILE_B, 1_000_100)
    for run in (fs.run_item_stats, fs.run_daily_volume, fs.run_dedup, fs.run_latest_upsert):
        run(fs.csv_lines(spark, landing, 1), f"{scratch}/out", f"{scratch}/ckpt-{run.__name__}")
    write_file(landing, "d2", "a.csv", FILE_A, 1_000_200)
    write_file(landing, "d2", "c.csv", FILE_C, 1_000_300)
    for run in (fs.run_item_stats, fs.run_daily_volume, fs.run_dedup, fs.run_latest_upsert):
        run(fs.csv_lines(spark, landing, 1), f"{scratch}/out", f"{scratch}/ckpt-{run.__name__}")
    valid = feed.valid_rows(batch_truth(spark, [("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", FILE_C)]))
    stats = {r.item_id: (r.n_ratings, r.avg_rating) for r in fs.item_stats(spark, f"{scratch}/out").collect()}
    assert stats == {10: (3, 13.0 / 3), 11: (2, 2.75), 13: (1, 1.0)}
    days = {str(r.day): (r.n_ratings, r.n_users) for r in fs.daily_volume(spark, f"{scratch}/out").collect()}
    assert days == {"2017-01-01": (4, 3), "2014-05-13": (1, 1), "2017-01-02": (1, 1)}
    distinct = sorted(map(tuple, fs.deduplicated(spark, f"{scratch}/out").collect()))
    assert distinct == sorted(set(map(tuple, valid.select("user_id", "item_id", "rating", "ts").collect())))
    current = sorted(map(tuple, fs.current_ratings(spark, f"{scratch}/out").collect()))
    assert current == [(1, 10, 4.0, 1483300000), (2, 10, 5.0, 1483300100), (3, 11, 3.0, 1483300300),
                       (5, 13, 1.0, 1483400000)]


def test_redelivery_with_a_changed_line_adds_only_that_line(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    write_file(landing, "d1", "c.csv", FILE_C, 1_000_000)
    fs.ingest(fs.csv_lines(spark, landing, 1), out, ckpt)
    changed = FILE_C[:1] + ["5,13,2.0,1483400000"]
    write_file(landing, "d2", "c.csv", changed, 1_000_100)
    write_file(landing, "d3", "c.csv", FILE_C, 1_000_200)
    fs.ingest(fs.csv_lines(spark, landing, 1), out, ckpt)
    got = sorted((r.line_no, r.rating) for r in fs.ingested_valid(spark, out).collect())
    assert got == [(2, 1.0), (2, 2.0)]
    (audit,) = fs.audit(spark, out).collect()
    assert (audit.n_lines, audit.n_valid, audit.n_skipped, audit.delivered) == (3, 2, 1, 3)


def test_current_ratings_after_restart_and_replay(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    base = ratings_df(spark, [(1, 10, 2.0, 1483300000), (3, 11, 1.0, 1483300400), (7, 7, 3.0, 5)])

    def run():
        fs.run_latest_upsert(fs.csv_lines(spark, landing, 1), out, ckpt, base=base)
        return sorted(map(tuple, fs.current_ratings(spark, out).collect()))

    write_file(landing, "d1", "a.csv", FILE_A, 1_000_000)
    first = [(1, 10, 4.0, 1483300000), (2, 10, 5.0, 1483300100), (3, 11, 1.0, 1483300400), (7, 7, 3.0, 5)]
    assert run() == first and run() == first
    write_file(landing, "d1", "b.csv", FILE_B, 1_000_100)
    write_file(landing, "d2", "c.csv", FILE_C, 1_000_200)
    both = sorted([*first, (5, 13, 1.0, 1483400000)])
    assert run() == both
    # Without its commit, the last batch runs again.
    last = max(int(name) for name in os.listdir(f"{ckpt}/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    assert run() == both


def test_landed_lines_of_one_file_may_come_in_pieces(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    lines = [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    for piece in (lines[:3], lines[3:], lines):
        spark.createDataFrame(piece, fs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        fs.ingest(fs.landed_lines(spark, landing, 1), out, ckpt)
    truth = feed.valid_rows(batch_truth(spark, [("b.csv", FILE_B)]))
    assert sorted(map(tuple, fs.ingested_valid(spark, out).collect())) == sorted(map(tuple, truth.collect()))
    (audit,) = fs.audit(spark, out).collect()
    assert (audit.n_lines, audit.delivered) == (5, 2)


def test_every_batch_reaches_the_table_of_current_ratings(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    seen, merge = [], fs._merge_ratings

    def watched(ratings, out_dir, batch_id):
        buckets = merge(ratings, out_dir, batch_id)
        seen.append(sorted(tuple(r)[:3] for r in fs.current_ratings(spark, out).collect()))
        return buckets

    monkeypatch.setattr(fs, "_merge_ratings", watched)
    for i, rating in enumerate((1.0, 2.0, 3.0)):
        write_file(landing, f"d{i}", "a.csv", [f"1,10,{rating},{100 + i}", f"{i + 2},10,5.0,7"], 1_000_000 + i)
    fs.run_latest_upsert(fs.csv_lines(spark, landing, 1), out, f"{scratch}/ckpt")
    tables = [sorted([(1, 10, float(n)), *[(u, 10, 5.0) for u in range(2, n + 2)]]) for n in (1, 2, 3)]
    assert [t for i, t in enumerate(seen) if t not in seen[:i]] == tables
