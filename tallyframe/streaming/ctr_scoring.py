"""Score incoming ads with the saved CTR model and append the predictions to a CSV directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.ml.persistence import load_model
from tallyframe.plans.ctr.model import DEFAULT_MODEL_DIR, SCORING_INPUTS, score
from tallyframe.session import job_session
from tallyframe.streaming.feed import (
    FileStreamSource,
    build_stream_parser,
    source_from_args,
)


def start(
    spark: SparkSession, source: FileStreamSource, output_dir: str, model_dir: str
) -> StreamingQuery:
    """Append ``ad_id`` and ``prediction`` to ``output_dir`` as CSV without a header.

    The file sink logs the files of each committed batch, and Spark reads only those from the directory. Partial
    output from an interrupted batch therefore never produces duplicates.
    """
    ads = source.read(spark, "ctr_examples", SCORING_INPUTS)
    predictions = score(load_model(spark, model_dir), ads).select("ad_id", "prediction")
    return source.start(
        predictions.writeStream.format("csv").option("path", output_dir)
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_stream_parser(__doc__, "the folder of the predictions")
    parser.add_argument(
        "--model", default=DEFAULT_MODEL_DIR, help="the saved model's folder"
    )
    args = parser.parse_args(argv)
    with job_session("click-rate scoring stream") as spark:
        start(spark, source_from_args(args), args.output, args.model).awaitTermination()


if __name__ == "__main__":
    main()
