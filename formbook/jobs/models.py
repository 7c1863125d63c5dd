"""Jobs that train, persist, evaluate and apply models.

Jobs that share an ``output_dir`` share the start features and the win model in it. Features are
rebuilt only if their input has changed. Inference-only jobs train a model, up to
``train_through``, only if none is stored. Without an ``output_dir``, a job writes to a temporary
directory that exists for the lifetime of the Spark application.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.betting import backtests, staking
from formbook.betting.market import with_race_share
from formbook.betting.tickets import price_tickets
from formbook.dataset import LABEL_COLUMNS, RacingData
from formbook.derived import DerivedTables
from formbook.functions.keys import race_year_partition_value
from formbook.jobs.daily import IncrementalFeatureTable
from formbook.models import evaluation, race_time, selection, top_three, win
from formbook.models.fitting import FittedModel, ModelSpec
from formbook.periods import (
    DEFAULT_RACE_DAY,
    DEFAULT_TRAIN_THROUGH,
    YearRange,
    parse_race_day,
)
from formbook.schemas import START_KEY
from formbook.storage.files import VersionLog
from formbook.storage.scratch import materialize, create_scratch_folder
from formbook.storage.tables import BulkTable, StoredTable, publish

# Columns that neither the win model nor its held-out forecasts read.
_UNUSED_FORECAST_COLUMNS = (
    "track_type",
    "distance",
    "field_size",
    "horse_number",
    "bracket",
)


class WinModelRun:
    """Features, examples and stored model shared by the win model jobs.

    Columns in ``omit`` are dropped from the features and examples, but not from the tables in
    ``output_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        years: YearRange | None = None,
        omit: Collection[str] = (),
    ):
        self.spark = spark
        self.tables = DerivedTables(spark, data_dir, output_dir, years)
        self.output_dir = self.tables.folder
        self._lasting = output_dir is not None
        self._model_dir = f"{self.output_dir}/win_model"
        self._omit = omit

    @cached_property
    def features(self) -> DataFrame:
        """Start features with labels and market-implied probabilities, computed only once."""
        features = self.tables.priced_features(self._omit)
        return features if self._lasting else materialize(features)

    @cached_property
    def examples(self) -> DataFrame:
        """Runners with odds, prepared for training or scoring."""
        return win.priced_examples(
            materialize(self.features) if self._lasting else self.features
        )

    @cached_property
    def stored_model(self) -> FittedModel | None:
        """The stored model, if any, loaded on first access and not refreshed afterwards."""
        return FittedModel.load(self.spark, self._model_dir)

    @property
    def _card(self) -> dict:
        return VersionLog(self.spark, self._model_dir).latest() or {}

    def _stamp(self, through: date) -> str:
        """Fingerprint the feature inputs up to the given date's year, ignoring later seasons."""
        return self.tables.stamp("start_feature_table", through.year)

    def train(
        self, train_through: date, recipe: ModelSpec = win.DEFAULT_RECIPE
    ) -> FittedModel:
        """Fit a model and save it as the latest version."""
        model = win.fit_win_model(self.examples, train_through, recipe)
        model.save(self.spark, self._model_dir, built_from=self._stamp(train_through))
        return model

    def stored_or_trained(self, train_through: date) -> FittedModel:
        """Return the stored model regardless of its training data, or train one if none exists."""
        return self.stored_model or self.train(train_through)

    def up_to_date(self, train_through: date) -> FittedModel:
        """Return the stored model if its input fingerprint and cutoff match; otherwise retrain."""
        expected = {
            "built_from": self._stamp(train_through),
            "train_through": str(train_through),
        }
        is_current = expected.items() <= self._card.items()
        return self.stored_model if is_current else self.train(train_through)

    def prediction_stamp(self, day: date) -> str:
        """Return a cache key covering the day's feature inputs and the latest model version."""
        return f"{self._stamp(day)}-{self._card['version']}"

    def predict(
        self, model: FittedModel, day: date, incremental: bool = False
    ) -> DataFrame:
        """Return the day's ``predictions``, recomputed if the latest model or features changed."""
        partition = f"{day:%Y%m%d}"
        cache_key = [self.prediction_stamp(day), incremental]
        partition_expr = F.substring("race_id", 1, len(partition))
        predictions = StoredTable(
            self.spark, f"{self.output_dir}/predictions", partition_expr
        )
        if predictions.notes.get(partition) != cache_key:
            runners = win.win_examples(self._features_on(day, incremental))
            predictions.replace(
                win.rank_runners(model, runners), [partition], **{partition: cache_key}
            )
        return predictions.read([partition])

    def _features_on(self, day: date, incremental: bool) -> DataFrame:
        null_finish = F.lit(None).cast("int")
        if not incremental:
            all_features = (
                self.tables.start_features() if self._lasting else self.features
            )
            return all_features.filter(F.col("race_date") == day).withColumn(
                "finish", null_finish
            )
        feature_table = IncrementalFeatureTable(
            self.spark, f"{self.output_dir}/feature_ledger"
        )
        data = self.tables.data
        features = feature_table.features_on(
            day, data.races, data.results, data.pedigree
        )
        return materialize(features.withColumn("finish", null_finish))


def parse_post_training_date(race_day: str, train_through: date) -> date:
    """Parse a race day, raising ``ValueError`` if it falls within the training period."""
    if (day := parse_race_day(race_day)) <= train_through:
        raise ValueError(
            f"{day} is inside the training period, which ends on {train_through}"
        )
    return day


def train_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Train and save ``win_model``, then score every runner after the training cutoff."""
    run = WinModelRun(spark, data_dir, output_dir, omit=_UNUSED_FORECAST_COLUMNS)
    return win.held_out_forecasts(run.train(train_through), run.examples)


def tune_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    recipes: Sequence[ModelSpec] = evaluation.CANDIDATE_RECIPES,
    catalog: bool = False,
) -> DataFrame:
    """Compare models and hyperparameters on validation years; save the best as ``win_model``.

    With ``catalog``, features are selected from the full feature catalog using the years before the
    validation years, and the best model is saved as ``catalog_model``.
    """
    run = WinModelRun(spark, data_dir, output_dir)
    if catalog:
        examples = _build_catalog_examples(run.tables)
        years = evaluation.validation_years(examples, train_through)
        selection_cutoff = date(years[0] - 1, 12, 31) if years else train_through
        examples, input_cols = _select_features(run.tables, examples, selection_cutoff)
    else:
        # Tree models sample by row position, so sort the runners by race within each partition.
        run.examples = materialize(
            win.win_examples(run.features).sortWithinPartitions(*START_KEY)
        )
        examples, input_cols = run.examples, None
    trials = evaluation.compare_recipes(examples, train_through, recipes, input_cols)
    ranked_trials = materialize(trials).orderBy("validation_log_loss", "recipe")
    best_trial = ranked_trials.first()
    specs_by_name = {str(recipe): recipe for recipe in recipes}
    best_spec = (
        specs_by_name[best_trial["recipe"]] if best_trial else win.DEFAULT_RECIPE
    )
    if catalog:
        model = win.fit_win_model(examples, train_through, best_spec, input_cols)
        model.save(spark, f"{run.output_dir}/catalog_model")
    else:
        run.train(train_through, best_spec)
    return ranked_trials.withColumn("is_best", F.col("recipe") == str(best_spec))


def predict_race_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race_day: str = DEFAULT_RACE_DAY,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    incremental: bool = False,
) -> DataFrame:
    """Rank one day's runners with the stored win model and write them to ``predictions``.

    A model is trained, up to ``train_through``, only if none is stored. The day must be later than
    the model's training period. Stored predictions for other days are preserved.

    A new race card changes the input, which triggers a full rebuild of the feature table. With
    ``incremental``, history comes from the aggregates maintained by ``refresh_start_features``
    instead.
    """
    run = WinModelRun(spark, data_dir, output_dir)
    training_cutoff = (
        run.stored_model.train_through if run.stored_model else train_through
    )
    day = parse_post_training_date(race_day, training_cutoff)
    return run.predict(run.stored_or_trained(train_through), day, incremental)


def train_catalog_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Train and save ``catalog_model`` on selected catalog features, then score held-out runners.

    Each feature's importance, and whether it was selected, is written to ``feature_worth``.
    """
    tables = DerivedTables(spark, data_dir, output_dir)
    examples, input_cols = _select_features(
        tables, _build_catalog_examples(tables), train_through
    )
    model = win.fit_win_model(examples, train_through, inputs=input_cols)
    model.save(spark, f"{tables.folder}/catalog_model")
    return win.held_out_forecasts(model, examples, "market_chance")


def _build_catalog_examples(tables: DerivedTables) -> DataFrame:
    finishes = tables.labels().select(*START_KEY, "finish")
    return win.priced_examples(
        materialize(tables.catalog().join(finishes, list(START_KEY)))
    )


def _select_features(
    tables: DerivedTables, examples: DataFrame, through: date
) -> tuple[DataFrame, list[str]]:
    """Select features by their importance on data up to ``through``.

    Return the examples with the selected input columns added, and the names of those columns.
    """
    candidates = selection.candidate_inputs(tables.catalog(), through)
    importance = selection.feature_worth(examples, candidates, through)
    selected = (
        publish(importance, f"{tables.folder}/feature_worth").filter("kept").collect()
    )
    input_exprs = dict(
        item for row in sorted(selected) for item in candidates[row.feature].items()
    )
    return examples.withColumns(input_exprs), list(input_exprs)


def value_bet_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Backtest win bets on the model's value picks, writing the runners to ``value_candidates``."""
    run = WinModelRun(spark, data_dir, output_dir, omit=_UNUSED_FORECAST_COLUMNS)
    forecasts = win.held_out_forecasts(
        run.stored_or_trained(train_through), run.examples
    )
    candidates = publish(
        forecasts, f"{run.output_dir}/value_candidates", race_year_partition_value()
    )
    return backtests.value_bet_backtest(candidates)


def staking_strategy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    rules: staking.StakingRules = staking.StakingRules(),
) -> DataFrame:
    """Select and settle bets for the held-out years, and summarize the results.

    Writes the thresholds evaluated on the training years to ``staking_trials``, the priced tickets
    to ``tickets``, and the decision and reason for each held-out race to ``race_decisions``.
    """
    run = WinModelRun(spark, data_dir, output_dir)
    model = run.stored_or_trained(train_through)
    scored = evaluation.honest_strengths(run.examples, model, rules.trial_years)
    pricing_cols = ("race_date", "field_size", "odds", "market_chance", "strength")
    scored = materialize(scored.select(*START_KEY, *LABEL_COLUMNS, *pricing_cols))
    runners = with_race_share(
        staking.filter_complete_fields(scored), F.col("strength"), "win_probability"
    )
    payouts = run.tables.data.payouts
    min_threshold = min(rules.thresholds)
    priced_tickets = price_tickets(runners, payouts, model.train_through, min_threshold)

    is_held_out = F.col("race_date") > model.train_through
    base_dir = run.output_dir
    trials = staking.evaluate_thresholds(priced_tickets.filter(~is_held_out), rules)
    trials = publish(trials, f"{base_dir}/staking_trials")
    tickets_table = BulkTable(spark, f"{base_dir}/tickets", race_year_partition_value())
    tickets_table.replace(
        staking.with_stakes(priced_tickets.filter(is_held_out), trials, rules)
    )
    tickets = tickets_table.read()
    decisions = staking.race_decisions(scored.filter(is_held_out), tickets)
    return staking.staking_summary(
        tickets, publish(decisions, f"{base_dir}/race_decisions")
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, first_year: int = evaluation.FIRST_TEST_YEAR
) -> DataFrame:
    """Retrain the win model for each test year and compare its forecasts with the market's."""
    examples = WinModelRun(spark, data_dir, None).examples
    return evaluation.walk_forward_validation(examples, first_year)


def feature_group_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Measure each feature group's contribution to the win model on held-out races."""
    run = WinModelRun(spark, data_dir, output_dir)
    return evaluation.feature_group_importance(
        run.stored_or_trained(train_through), run.examples
    )


def win_model_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Compare predicted win probabilities with observed win rates on held-out races."""
    run = WinModelRun(spark, data_dir, output_dir, omit=_UNUSED_FORECAST_COLUMNS)
    forecasts = win.held_out_forecasts(
        run.stored_or_trained(train_through), run.examples
    )
    return evaluation.calibration(forecasts).orderBy("chance_up_to")


def train_top_three_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Train and save ``top_three_model``, which uses no odds, then score every held-out start."""
    features = DerivedTables(spark, data_dir, output_dir).labelled_features()
    examples = materialize(top_three.build_top_three_examples(features))
    model = top_three.fit_top_three_model(examples, train_through)
    model.save(spark, f"{output_dir or create_scratch_folder(spark)}/top_three_model")
    return top_three.predict_top_three(model, examples)


def train_race_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: date = DEFAULT_TRAIN_THROUGH,
) -> DataFrame:
    """Train and save ``race_time_model``, then predict the time of every held-out start."""
    examples = materialize(
        race_time.build_time_examples(RacingData(spark, data_dir).clean_starts)
    )
    model = race_time.fit_time_model(examples, train_through)
    model.save(spark, f"{output_dir or create_scratch_folder(spark)}/race_time_model")
    return race_time.predict_race_times(model, examples)
