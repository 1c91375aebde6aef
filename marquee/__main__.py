"""Command line: ``python -m marquee {ingest,features,predict,score} ...`` (or through spark-submit).

ingest   --landed DIR --out DIR   land-folder files to the six raw parquet tables
features --tables DIR --out DIR   quarantine and feature table (optionally --fit-split train)
predict  --tables DIR --out DIR   features, both models, one prediction file per scored split
score    --tables DIR --models DIR --out DIR   the same files from the models of an earlier predict run
"""

from __future__ import annotations

import argparse

from marquee.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--landed", required=True)
    ingest.add_argument("--out", required=True)
    features = sub.add_parser("features")
    features.add_argument("--tables", required=True)
    features.add_argument("--out", required=True)
    features.add_argument("--fit-split", default=None)
    predict = sub.add_parser("predict")
    predict.add_argument("--tables", required=True)
    predict.add_argument("--out", required=True)
    score = sub.add_parser("score")
    score.add_argument("--tables", required=True)
    score.add_argument("--models", required=True)
    score.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master, args.shuffle_partitions)
    if args.command == "ingest":
        from marquee.plans.ingest import ingest_landed_files

        ingest_landed_files(spark, args.landed, args.out).show(truncate=False)
    elif args.command == "features":
        from marquee.plans.jobs import write_feature_job
        from marquee.sources.tables import load_movie_tables

        features_path, quarantine_path = write_feature_job(load_movie_tables(spark, args.tables), args.out, args.fit_split)
        print(f"features: {features_path}\nquarantine: {quarantine_path}")
    elif args.command == "score":
        from marquee.plans.predict import score_with_saved_models
        from marquee.sources.tables import load_movie_tables

        score_with_saved_models(spark, load_movie_tables(spark, args.tables), args.models, args.out)
        print(f"predictions: {args.out}/predictions")
    else:
        from marquee.plans.predict import run_predictions
        from marquee.sources.tables import load_movie_tables

        print(f"predictions: {run_predictions(spark, load_movie_tables(spark, args.tables), args.out)}")


if __name__ == "__main__":
    main()
