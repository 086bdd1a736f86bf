"""Score and monitor a stream of prediction requests. Invalid requests get an error response."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.jobs.registry import ModelRegistry
from skytally.operators.catalogue import STAR
from skytally.operators.requests import RESPONSE_SCHEMA, Model, score_requests
from skytally.sources.merge_table import MergeTable
from skytally.streaming.job import (
    StreamJob,
    deduplicate_stream,
    latest_counts,
    merge_into,
)

log = logging.getLogger(__name__)


class ScoringJob(StreamJob):
    """Base class for jobs that score requests with a single preloaded model."""

    input_table = "score_requests"

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output)
        self.model = model


class AnswerLog(ScoringJob):
    """Appends one JSON response per input row to ``output/answers``, without state or shuffle.

    If given, ``model_id`` is recorded in each response, so the log can continue with another model.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Model,
        model_id: str | None = None,
    ) -> None:
        super().__init__(spark, output, model)
        self._stamp = {"model_id": F.lit(model_id)} if model_id else {}

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requests = stream.select("request_id", "body").withColumns(self._stamp)
        writer = score_requests(requests, self.model).writeStream.format("json")
        return {
            "answers": writer.options(
                path=f"{self.output}/answers", ignoreNullFields=True
            )
        }

    def result(self) -> DataFrame:
        schema = (
            f"{RESPONSE_SCHEMA}, model_id STRING" if self._stamp else RESPONSE_SCHEMA
        )
        return self.spark.read.json(f"{self.output}/answers", schema)


class AnswerOnce(ScoringJob):
    """Stores exactly one response per ``request_id``, even if the request is redelivered."""

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output, model)
        self._answers = MergeTable(
            spark, f"{output}/answers", RESPONSE_SCHEMA, ["request_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Deduplicate after scoring to keep request bodies out of the shuffle and the state store.
        responses = score_requests(stream.select("request_id", "body"), self.model)
        return {
            "answers": merge_into(
                deduplicate_stream(responses, "request_id"), self._answers
            )
        }

    def result(self) -> DataFrame:
        return self._answers.read()


class OutcomeWindows(ScoringJob):
    """Counts requests, errors and star predictions per caller in sliding windows of ``sent_at``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Model,
        length: str = "6 hours",
        slide: str = "3 hours",
    ) -> None:
        super().__init__(spark, output, model)
        self._length, self._slide = length, slide
        self._windows = MergeTable(
            spark,
            f"{output}/windows",
            "window_start TIMESTAMP, caller STRING, n BIGINT, n_error BIGINT, n_star BIGINT",
            ["window_start", "caller"],
            latest_counts("window_start", "caller"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        window_counts = (
            score_requests(stream.select("caller", "sent_at", "body"), self.model)
            .groupBy(F.window("sent_at", self._length, self._slide), "caller")
            .agg(
                F.count("*").alias("n"),
                F.count("error").alias("n_error"),
                F.count_if(F.col("prediction") == STAR).alias("n_star"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "caller",
                "n",
                "n_error",
                "n_star",
            )
        )
        return {"windows": merge_into(window_counts, self._windows)}

    def result(self) -> DataFrame:
        star_rate = F.try_divide("n_star", F.col("n") - F.col("n_error"))
        return self._windows.read().withColumn("star_rate", star_rate)


class AnswerWithLatestModel(StreamJob):
    """Scores each batch with the registry's latest forest model and records its ``model_version``.

    Retraining runs separately and never blocks the stream: a new version is loaded between
    batches, once it is complete.
    """

    input_table = "score_requests"

    def __init__(
        self, spark: SparkSession, output: str, registry: ModelRegistry
    ) -> None:
        super().__init__(spark, output)
        self._registry = registry
        self._version = registry.latest_version()
        self._model = registry.load(self._version)
        self._answers = MergeTable(
            spark,
            f"{output}/answers",
            f"{RESPONSE_SCHEMA}, model_version INT",
            ["request_id"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requests = stream.select("request_id", "body")
        return {"answers": merge_into(requests, self._answers, self._answer)}

    def result(self) -> DataFrame:
        return self._answers.read()

    def _answer(self, requests: DataFrame) -> DataFrame:
        version = self._registry.latest_version()
        if version != self._version:
            log.info("model version %d replaces version %d", version, self._version)
            self._version, self._model = version, self._registry.load(version)
        return score_requests(requests, self._model).withColumn(
            "model_version", F.lit(version)
        )
