"""Resumable end-to-end pipeline from rainfall grids to alerts and the dashboard."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spatewatch.concurrency import run_concurrently
from spatewatch.defaults import SCORED_YEAR, TRAINING_PERIOD
from spatewatch.functions.hazards import HAZARDS, is_high
from spatewatch.functions.numbers import indicator
from spatewatch.functions.periods import Period
from spatewatch.jobs.dashboard import build_dashboard
from spatewatch.jobs.delivery import with_delivery_columns, deliver_alerts
from spatewatch.jobs.extraction import MEANS, extract_files, read_extracted_series
from spatewatch.jobs.prediction import publish_predictions
from spatewatch.models.classifiers import RiskModels, Training
from spatewatch.models.forest import CYCLONE_FOREST, FLOOD_FOREST, ForestSpec
from spatewatch.operators.alerts import filter_high_risk
from spatewatch.operators.boxes import rain_boxes, track_boxes
from spatewatch.operators.features import scoring_features
from spatewatch.operators.rainfall import parse_rain_deliveries
from spatewatch.operators.storms import regional_storm_days, global_storm_days
from spatewatch.sources.alert_sink import Sender
from spatewatch.storage.commits import CommitLog
from spatewatch.storage.digests import content_digest
from spatewatch.storage.outputs import OutputFolder

log = logging.getLogger(__name__)

# Stages within a phase run concurrently, and each depends on every stage of the previous phase.
PHASES = (
    ("extract", "train_flood", "train_cyclone"),
    ("score",),
    ("alerts", "dashboard"),
)
STAGE_DEPENDENCIES = {
    stage: upstream for upstream, phase in zip(((), *PHASES), PHASES) for stage in phase
}

# External inputs read by each stage.
STAGE_INPUTS = {
    "extract": ("grids", "rain_boxes"),
    "train_flood": ("training_rain",),
    "train_cyclone": ("training_rain", "training_tracks", "track_boxes"),
    "score": ("scored_tracks",),
    "alerts": ("topics",),
    "dashboard": (),
}


@dataclass(frozen=True)
class FullRun:
    """Inputs and settings for a pipeline run. Each stage writes to a subdirectory named after it.

    A stage is marked as finished only after all its output is written. The commit record stores
    its settings, digests of its inputs and the versions of its upstream stages. A rerun executes
    only the stages that were interrupted or for which any of these has changed.
    """

    grid_files: DataFrame
    deliveries: DataFrame
    tracks: DataFrame
    regions: DataFrame
    output_dir: str
    today: date
    year: int = SCORED_YEAR
    training: Period = TRAINING_PERIOD
    flood_spec: ForestSpec = FLOOD_FOREST
    cyclone_spec: ForestSpec = CYCLONE_FOREST
    sender: Sender | None = None

    def run(self, stage: str | None = None) -> list[str]:
        """Run all unfinished stages, or force the given stage to run. Return the stages run."""
        if stage is not None and stage not in STAGE_DEPENDENCIES:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGE_DEPENDENCIES)}"
            )
        digests = self._input_digests()
        if stage is not None:
            if unmet_deps := [
                dep
                for dep in STAGE_DEPENDENCIES[stage]
                if not self._is_finished(dep, digests)
            ]:
                raise ValueError(
                    f"Stage {stage} needs {', '.join(unmet_deps)} to finish first"
                )
            self._perform(stage, digests, self._training_for([stage]))
            return [stage]
        executed = []
        for phase in PHASES:
            pending = [name for name in phase if not self._is_finished(name, digests)]
            run_stage = partial(
                self._perform, digests=digests, training=self._training_for(pending)
            )
            run_concurrently(
                self._spark, [partial(run_stage, name) for name in pending]
            )
            executed += pending
        return executed

    def predictions(self) -> DataFrame:
        """Return the scored series with an ``alerts`` column counting each row's alerts."""
        alert_count = sum(indicator(is_high(hazard.probability)) for hazard in HAZARDS)
        return (
            self._output("score")
            .read("scored_series")
            .withColumn("alerts", alert_count)
        )

    def cell_counts(self) -> DataFrame:
        """Return the grid cell count and value count for each time step of the series."""
        return self._output("extract").read(MEANS).drop("rainfall_mm")

    @property
    def _spark(self) -> SparkSession:
        return self.regions.sparkSession

    def _input_digests(self) -> dict[str, str]:
        """Hash each input in one scan, using only the rows and columns a stage depends on."""
        rain = self.deliveries.select("region_id", "obs_date", "rainfall_mm")
        tracks = self.tracks.select("iso_time", "lat", "lon", "wmo_wind", "wmo_pres")
        inputs = {
            "grids": self.grid_files.select("file_path", "file_bytes"),
            "rain_boxes": rain_boxes(self.regions),
            "track_boxes": track_boxes(self.regions),
            "topics": self.regions.select("region_id", "alert_topic"),
            "training_rain": rain.filter(self.training.holds_text("obs_date")),
            "training_tracks": tracks.filter(self.training.holds_text("iso_time")),
            "scored_tracks": tracks.filter(
                Period.of_years(self.year).holds_text("iso_time")
            ),
        }
        digest_jobs = [partial(content_digest, df) for df in inputs.values()]
        return dict(zip(inputs, run_concurrently(self._spark, digest_jobs)))

    def _is_finished(self, stage: str, digests: dict[str, str]) -> bool:
        if not all(
            self._is_finished(dep, digests) for dep in STAGE_DEPENDENCIES[stage]
        ):
            return False
        return self._progress(stage).latest().record == self._receipt(stage, digests)

    def _perform(self, stage: str, digests: dict[str, str], training: Training) -> None:
        log.info("Running stage %s", stage)
        handlers = {
            "extract": self._extract,
            "train_flood": partial(self._train_flood, training),
            "train_cyclone": partial(self._train_cyclone, training),
            "score": self._score,
            "alerts": self._alert,
            "dashboard": self._report,
        }
        self._progress(stage).append({"finished": False})
        handlers[stage]()
        self._progress(stage).append(self._receipt(stage, digests))

    def _receipt(self, stage: str, digests: dict[str, str]) -> dict[str, object]:
        settings = {
            "extract": self.year,
            "train_flood": (self.training, self.flood_spec),
            "train_cyclone": (self.training, self.cyclone_spec),
            "alerts": self.sender is not None,
            "dashboard": self.today,
        }
        return {
            "finished": True,
            "settings": repr(settings.get(stage)),
            "inputs": {name: digests[name] for name in STAGE_INPUTS[stage]},
            "read": {
                dep: self._progress(dep).latest().version
                for dep in STAGE_DEPENDENCIES[stage]
            },
        }

    def _progress(self, stage: str) -> CommitLog:
        return CommitLog(self._spark, f"{self.output_dir}/progress/{stage}")

    def _folder(self, stage: str) -> str:
        return f"{self.output_dir}/{stage}"

    def _output(self, stage: str) -> OutputFolder:
        return OutputFolder(self._spark, self._folder(stage))

    def _extract(self) -> None:
        period = Period.of_years(self.year)
        extract_files(self.grid_files, self.regions, period, self._folder("extract"))

    def _training_for(self, stages: list[str]) -> Training:
        """Build a ``Training`` shared by the given stages, so examples are computed only once."""
        return Training(
            parse_rain_deliveries(self.deliveries, self.training),
            self.flood_spec if "train_flood" in stages else None,
            self.cyclone_spec if "train_cyclone" in stages else None,
            partial(regional_storm_days, self.tracks, self.regions, self.training),
        )

    def _train_flood(self, training: Training) -> None:
        training.fit_flood().forest.save(self._spark, self._folder("train_flood"))

    def _train_cyclone(self, training: Training) -> None:
        training.fit_cyclone().forest.save(self._spark, self._folder("train_cyclone"))

    def _score(self) -> None:
        series = read_extracted_series(self._spark, self._folder("extract"))
        storm_days = global_storm_days(self.tracks, Period.of_years(self.year))
        models = RiskModels.load(
            self._spark, self._folder("train_flood"), self._folder("train_cyclone")
        )
        scored = models.score(scoring_features(series, storm_days, time="obs_time"))
        output = self._output("score")
        publish_predictions(output.write("scored_series", scored), output, self.year)

    def _alert(self) -> None:
        predictions = self.predictions()
        output = self._output("alerts")
        output.write(
            "alerts", with_delivery_columns(filter_high_risk(predictions), self.regions)
        )
        if self.sender:
            deliver_alerts(
                predictions, self.regions, output.path("delivery_log"), self.sender
            )

    def _report(self) -> None:
        predictions_dir = self._folder("score")
        dashboard_dir = self._folder("dashboard")
        build_dashboard(
            self._spark, predictions_dir, self.year, self.today, dashboard_dir
        )
