"""Run the study's headline path: python -m reelscope DATA_DIR [--ratio 0.8] [--out PATH].

With only the data folder, it splits the log at 0.8, fits the rank-25 model,
segments users with k-means and prints the ten genres the largest segment
rates 4 or more; with --out it also writes them as parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelscope.plans.jobs import SEGMENT_RATIO, headline_profile


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding ratings.parquet and movies.parquet")
    parser.add_argument("--ratio", type=float, default=SEGMENT_RATIO, help="training share of the time split")
    parser.add_argument("--out", help="write the ranked genres here as parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelscope").getOrCreate()
    ranked = headline_profile(spark, args.data_dir, args.ratio).orderBy("genre_rank")
    if args.out:
        ranked.write.mode("overwrite").parquet(args.out)
    ranked.show(truncate=False)


if __name__ == "__main__":
    main()
