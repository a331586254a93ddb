"""Runnable jobs over a folder of input tables, one function per report or table.

Each function takes a session and the folder that holds the input tables as
``<folder>/<name>.parquet`` (see :func:`visitlens.sources.load_inputs`) and returns the
result as a DataFrame. The model jobs share one feature set and one set of fitted fold
models per folder and session: the first job that needs them fits them and writes
every stage below the session's shared checkpoint folder; later jobs read them back.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import approx, audience, audits, baselines, datasets, enrich, interactions
from visitlens.operators import neighbours, profiles, recommendations, scaling, text
from visitlens.operators.joins import bounded_broadcast
from visitlens.operators.metrics import combined_score
from visitlens.plans import jobs
from visitlens.plans.features import FeatureSet
from visitlens.session import cut_lineage, ensure_checkpoint_dir, work_dir
from visitlens.sources import load_inputs
from visitlens.sources.tables import (read_lookup_csv, read_visits, write_lookup_csv, write_predictions_csv,
                                      write_table)
from visitlens.streaming.ingest import split_valid

#: rows of a user id and a label that are sent to every executor; they take about 40 bytes each there
MAX_BROADCAST_USERS = 4_000_000


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return load_inputs(spark, folder)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["visits"]


def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """``df`` as stored in ``<out_dir>/<name>``, by default in a fresh folder of the run."""
    path = f"{(out_dir or work_dir(df.sparkSession, 'tables')).rstrip('/')}/{name}"
    return df.sparkSession.read.parquet(write_table(df, path))


# ---------------------------------------------------------------- per-user profiles

def request_count_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Request statistics per user, written as the table ``request_count_stats``."""
    return _written(profiles.request_count_stats(_visits(spark, folder)), "request_count_stats", out_dir)


def part_of_day_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.part_of_day_shares(_visits(spark, folder))


def weekday_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekday_shares(_visits(spark, folder))


def os_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.os_flags(_visits(spark, folder))


def device_type_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_type_flags(_visits(spark, folder))


def manufacturer_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.manufacturer_flags(_visits(spark, folder))


def region_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.region_flags(_visits(spark, folder))


def mean_device_price(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.mean_device_price(_visits(spark, folder))


def tld_list_clean(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.known_tlds(_tables(spark, folder)["tld_list"])


def tld_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.tld_row_counts(t["visits"], t["tld_list"])


def tld_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.tld_profile(t["visits"], t["tld_list"])


def user_demography(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.user_demography(t["visits"], t["city_population"], t["city_income"],
                                  t["region_income"], t["region_age"])


def user_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """All ten profile tables from one shared projection, as ``(user_id, table, key, value)``."""
    t = _tables(spark, folder)
    return jobs.user_profile_long(jobs.user_profile_tables(t["visits"], t))


def standardized_request_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return scaling.standardized_request_features(t["visits"], t["targets"], t["submit_ids"])


# ---------------------------------------------------------------- lookups and audits

def lookups_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.lookups_validation(t["visits"], t)


def place_reference(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row for each city and region, from the four lookups as ``;``-separated text files."""
    out_dir = (out_dir or work_dir(spark, "places")).rstrip("/")
    names = {"city_income": ("place", "city_name", "subject", "zp")}
    lookups = {}
    for name in ("city_population", "city_income", "region_income", "region_age"):
        path = write_lookup_csv(load_inputs(spark, folder, (name,))[name], f"{out_dir}/{name}_csv")
        lookups[name] = read_lookup_csv(spark, path, names.get(name))
    return _written(enrich.place_reference(lookups), "place_reference", out_dir)


def unknown_city_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.unknown_city_report(t["visits"], t["city_population"], t["city_income"])


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.label_audit(t["targets"], t["visits"])


def duplicate_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_visit_rows(_visits(spark, folder))


def late_visit_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_visit_arrivals(_visits(spark, folder))


def host_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.host_format_audit(_visits(spark, folder))


def host_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return audits.host_first_seen(_visits(spark, folder))


def daily_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.daily_activity_profile(_visits(spark, folder))


def region_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.region_label_profile(t["visits"], t["targets"])


def device_price_by_maker(spark: SparkSession, folder: str) -> DataFrame:
    return audits.device_price_by_maker(_visits(spark, folder))


def prediction_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    vocabulary = text.top_host_tokens(text.host_token_counts(t["visits"]))
    return audits.prediction_coverage_report(t["visits"], t["submit_ids"], vocabulary)


# ---------------------------------------------------------------- host text

def host_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.host_token_counts(_visits(spark, folder))


def top_host_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_host_tokens(text.host_token_counts(_visits(spark, folder)))


def _kept_tokens(visits: DataFrame) -> DataFrame:
    vocabulary = text.top_host_tokens(text.host_token_counts(visits))
    return text.vocabulary_token_counts(visits, vocabulary)


def user_host_documents(spark: SparkSession, folder: str) -> DataFrame:
    visits = _visits(spark, folder)
    return text.user_host_documents(visits, text.top_host_tokens(text.host_token_counts(visits)))


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return text.tfidf_vocabulary(_kept_tokens(_visits(spark, folder)))


def url_tfidf_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF weights; the token vocabulary, the term list and the weights are written as
    ``vocabulary``, ``tfidf_vocabulary`` and ``tfidf``."""
    out_dir = out_dir or work_dir(spark, "tfidf")
    visits = _visits(spark, folder)
    tokens = _written(text.top_host_tokens(text.host_token_counts(visits)), "vocabulary", out_dir)
    kept = text.vocabulary_token_counts(visits, tokens)
    terms = _written(text.tfidf_vocabulary(kept), "tfidf_vocabulary", out_dir)
    return _written(text.url_tfidf_features(kept, terms), "tfidf", out_dir)


# ---------------------------------------------------------------- interaction graph

def host_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.host_dictionary(_visits(spark, folder))


def user_host_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ratings, written in order of ``user_id`` as ``ratings`` beside the ``host_dictionary``."""
    out_dir = out_dir or work_dir(spark, "ratings")
    visits = _visits(spark, folder)
    hosts = _written(interactions.host_dictionary(visits), "host_dictionary", out_dir)
    ratings = interactions.user_host_ratings(visits, hosts).orderBy("user_id", "item_id")
    return _written(ratings, "ratings", out_dir)


def ratings_summary(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.ratings_summary(_visits(spark, folder))


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    """A vector per user. The fitted host weights, the host dictionary and the ratings it rests
    on are written beside it in the run's ``features`` folder."""
    return _chain(spark, folder).features.factors


def factor_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with the most similar factors for each user, and how many hosts they share."""
    hosts = cut_lineage(interactions.host_dictionary(_visits(spark, folder)))
    ratings = cut_lineage(interactions.user_host_ratings(_visits(spark, folder), hosts))
    return neighbours.factor_neighbours(interactions.user_factors(ratings, hosts), ratings)


def host_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty new hosts for each user, learnt from older visits and tested on later ones."""
    return recommendations.host_recommendations(_visits(spark, folder))


# ---------------------------------------------------------------- row sets

def full_variant_users(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.full_variant_users(_visits(spark, folder))


def short_variant_users(spark: SparkSession, folder: str) -> DataFrame:
    visits = _visits(spark, folder)
    vocabulary = text.top_host_tokens(text.host_token_counts(visits))
    return datasets.short_variant_users(visits, vocabulary)


def _variant_users(visits: DataFrame, variant: str) -> DataFrame:
    full = datasets.full_variant_users(visits)
    if variant == "full":
        return full
    vocabulary = text.top_host_tokens(text.host_token_counts(visits))
    return datasets.short_variant_users(visits, vocabulary, full)


def _training_rows(spark: SparkSession, folder: str, target: str, variant: str) -> DataFrame:
    t = _tables(spark, folder)
    labels = jobs.labels_for(target, t["targets"])
    return datasets.training_rows(labels, _variant_users(t["visits"], variant))


def _with_features(spark: SparkSession, folder: str, out_dir: str | None, name: str,
                   variant: str, rows) -> DataFrame:
    """Write ``rows()`` with each user's feature row as the stage ``name``; return its own columns."""
    chain = _chain(spark, folder, out_dir)

    def build() -> DataFrame:
        # the narrow rows go to the wide ones, which stay where they are read
        found = cut_lineage(rows(chain)).hint("shuffle_hash")
        return chain.matrix(variant).join(bounded_broadcast(found, MAX_BROADCAST_USERS), "user_id")

    return chain.stages.table(name, build).drop("features")


def _write_training_rows(spark: SparkSession, folder: str, out_dir: str | None, target: str,
                         variant: str) -> DataFrame:
    return _with_features(
        spark, folder, out_dir, f"{target}_training_rows_{variant}", variant,
        lambda chain: datasets.training_rows(jobs.labels_for(target, chain.tables["targets"]),
                                             chain.features.users(variant)))


def gender_training_rows_full(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_training_rows(spark, folder, out_dir, "gender", "full")


def gender_training_rows_short(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_training_rows(spark, folder, out_dir, "gender", "short")


def age_training_rows_full(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_training_rows(spark, folder, out_dir, "age", "full")


def age_training_rows_short(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_training_rows(spark, folder, out_dir, "age", "short")


def _write_scoring_rows(spark: SparkSession, folder: str, out_dir: str | None, variant: str) -> DataFrame:
    return _with_features(
        spark, folder, out_dir, f"scoring_rows_{variant}", variant,
        lambda chain: datasets.scoring_rows(chain.tables["submit_ids"], chain.features.users(variant)))


def scoring_rows_full(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_scoring_rows(spark, folder, out_dir, "full")


def scoring_rows_short(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _write_scoring_rows(spark, folder, out_dir, "short")


def stratified_gender_folds(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.stratified_folds(_training_rows(spark, folder, "gender", "full"), "is_male")


def stratified_age_folds(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.stratified_folds(_training_rows(spark, folder, "age", "full"), "age")


# ---------------------------------------------------------------- baselines

def feature_gender_gini(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return baselines.feature_gender_gini(t["visits"], t["targets"])


def region_mode_age_f1(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return baselines.region_mode_age_f1(t["visits"], t["targets"])


def age_prior_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return baselines.age_prior_log_loss(t["visits"], t["targets"])


def baseline_competition_score(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return baselines.baseline_competition_score(t["visits"], t["targets"])


# ---------------------------------------------------------------- approximate counts

def approx_top_host_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_host_tokens(_visits(spark, folder))


def approx_users_per_tld(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_per_tld(_visits(spark, folder))


def approx_request_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_request_quantiles(_visits(spark, folder))


def approx_distinct_hosts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_hosts_per_user(_visits(spark, folder))


# ---------------------------------------------------------------- feature matrices and models

class _Chain:
    """The feature set and the fold-model jobs of one folder, fitted on first use."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None):
        self.spark = spark
        self.tables = _tables(spark, folder)
        self.stages = jobs.Stages(spark, out_dir or work_dir(spark, "chain"))
        self.out_dir = self.stages.out_dir
        self.features = FeatureSet(spark, self.tables,
                                   keep=jobs.Stages(spark, f"{self.out_dir}/features").table)
        self.results: dict[tuple[str, str], jobs.Predictions] = {}
        self.datasets: dict[tuple[str, str], jobs.VariantData] = {}
        self.locks = {(t, v): threading.Lock() for t in jobs.TARGETS for v in jobs.VARIANTS}

    def matrix(self, variant: str) -> DataFrame:
        """Unscaled feature rows; ``catalog_<variant>`` beside them names each position."""
        catalog = self.stages.table(f"catalog_{variant}", lambda: self.features.catalog(variant))
        return self.stages.table(f"matrix_{variant}", lambda: self.features.matrix(variant, catalog))

    def data(self, target: str, variant: str) -> jobs.VariantData:
        with self.locks[(target, variant)]:
            return self._data(target, variant)

    def _data(self, target: str, variant: str) -> jobs.VariantData:
        if (target, variant) not in self.datasets:
            self.datasets[(target, variant)] = jobs.variant_data(
                self.features, self.tables["targets"], self.tables["submit_ids"],
                target, variant)
        return self.datasets[(target, variant)]

    def result(self, target: str, variant: str) -> jobs.Predictions:
        with self.locks[(target, variant)]:
            if (target, variant) not in self.results:
                name = f"{target}_{variant}"
                path = self.stages.path(name)
                self.results[(target, variant)] = (
                    jobs.reload(self.spark, path) if self.stages.done(f"{name}/fold_scores")
                    else jobs.fit_predict(self._data(target, variant), path))
            return self.results[(target, variant)]

    def all_results(self) -> dict[tuple[str, str], jobs.Predictions]:
        """Every target and variant, the four jobs submitted concurrently."""
        keys = list(self.locks)
        with ThreadPoolExecutor(max_workers=len(keys)) as pool:
            done = list(pool.map(lambda key: self.result(*key), keys))
        return dict(zip(keys, done))


_CHAINS: dict[tuple[str, str, str | None], _Chain] = {}
_CHAINS_LOCK = threading.Lock()


def _chain(spark: SparkSession, folder: str, out_dir: str | None = None) -> _Chain:
    ensure_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), out_dir)
    with _CHAINS_LOCK:
        if key not in _CHAINS:
            _CHAINS[key] = _Chain(spark, folder, out_dir)
        return _CHAINS[key]


def feature_matrix_full(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled wide rows ``(user_id, features)`` of the full variant."""
    return _chain(spark, folder).matrix("full")


def feature_matrix_short(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled wide rows ``(user_id, features)`` of the short variant (TF-IDF added)."""
    return _chain(spark, folder).matrix("short")


def gender_predictions_full(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(spark, folder).result("gender", "full").predictions


def gender_predictions_short(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(spark, folder).result("gender", "short").predictions


def age_predictions_full(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(spark, folder).result("age", "full").predictions


def age_predictions_short(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(spark, folder).result("age", "short").predictions


def gender_oof_scores(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.oof_table(_chain(spark, folder).result("gender", "full"), "gender")


def age_oof_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.oof_table(_chain(spark, folder).result("age", "full"), "age")


def cv_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    chain = _chain(spark, folder)
    results = chain.all_results()
    parts = [results[(t, v)].fold_scores.select(
        F.lit(t).alias("target"), F.lit(v).alias("variant"), F.col("fold").cast("int"),
        F.col("score").cast("double")) for t in jobs.TARGETS for v in jobs.VARIANTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rescore_from_saved_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reload the saved full-variant gender fold models and score the scoring users again.

    With the ``out_dir`` of an earlier run, its models are used and nothing is fitted."""
    chain = _chain(spark, folder, out_dir)
    saved = chain.result("gender", "full")
    return jobs.rescore(spark, saved.model_dir, chain.features, chain.tables["submit_ids"],
                        "full")


def end_to_end_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain: four fold-model jobs merged into one row per scoring user.

    Every stage's table, the fold models and the submission are written to ``out_dir``. A run
    that was stopped continues after its last complete stage when called with the same
    ``out_dir``, also in a new session; without one, each session starts a folder of its own.
    """
    chain = _chain(spark, folder, out_dir)
    results = chain.all_results()
    merged = jobs.final_submission(
        results[("gender", "short")].predictions, results[("gender", "full")].predictions,
        results[("age", "short")].predictions, results[("age", "full")].predictions)
    path = f"{chain.out_dir}/submission"
    merged.write.mode("overwrite").parquet(path)
    submission = spark.read.parquet(path)
    jobs.write_submission_csv(submission, f"{chain.out_dir}/submission_csv")
    return submission


def host_audience(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Gender and age of every host's users, predicted where no label is known."""
    t = _tables(spark, folder)
    return audience.host_audience(t["visits"], t["targets"], end_to_end_predictions(spark, folder, out_dir))


def stacking_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Competition scores of two kinds of classifiers and of a stack that learns from both."""
    from visitlens.plans import linear

    chain = _chain(spark, folder)
    scores = {}
    for target in jobs.TARGETS:
        data = chain.data(target, "full")
        scores[target] = linear.stacked_scores(data.train, data.label, target, datasets.DEFAULT_FOLDS)
    gender, age = (scores[t].select("model", F.col("users").alias(f"{t}_users"), F.col("score").alias(metric))
                   for t, metric in (("gender", "gini"), ("age", "weighted_f1")))
    return gender.join(age, "model").select(
        "model", "weighted_f1", "gini", combined_score(F.col("weighted_f1"), F.col("gini")).alias("score"), "gender_users", "age_users")


def feature_block_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with each default feature block left out and each further block added."""
    from visitlens.plans import linear
    from visitlens.plans.features import FULL_BLOCKS, FURTHER_BLOCKS

    chain = _chain(spark, folder)
    further = [name for name, _ in FURTHER_BLOCKS]
    shown = {"request": "requests"}
    sets = {"default": FULL_BLOCKS} | {
        f"without {shown.get(b, b)}": [x for x in FULL_BLOCKS if x != b] for b in FULL_BLOCKS} | {
        f"with {b}": [*FULL_BLOCKS, b] for b in further}
    parts = []
    for target in jobs.TARGETS:
        data = jobs.variant_data(chain.features, chain.tables["targets"], chain.tables["submit_ids"], target, "full",
                                 blocks=[*FULL_BLOCKS, *further])
        places = data.catalog.select("block", "position").collect()
        found = linear.feature_set_scores(
            data.train, data.label, target,
            {name: [r["position"] for r in places if r["block"] in blocks] for name, blocks in sets.items()}, datasets.DEFAULT_FOLDS)
        base = found.where("feature_set = 'default'").select(F.col("score").alias("_base"))
        parts.append(found.crossJoin(F.broadcast(base)).select(
            F.lit(target).alias("target"), "feature_set", "users", "score", (F.col("score") - F.col("_base")).alias("change")))
    return parts[0].unionByName(parts[1])


def score_next_load(spark: SparkSession, folder: str, run_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gender and age for every user of the folder's ``visit_deliveries``, from a saved run.

    ``run_dir`` is the ``out_dir`` of an :func:`end_to_end_predictions` run, of this session or
    any before; nothing is fitted, and a missing part is an error. Invalid deliveries are left out.
    The result is written as the table ``next_load`` and as CSV.
    """
    from visitlens.plans.scoring import SavedRun

    out_dir = out_dir or work_dir(spark, "next-load")
    valid, _ = split_valid(read_visits(spark, f"{folder.rstrip('/')}/visit_deliveries.parquet"))
    lookups = load_inputs(spark, folder, ("city_population", "city_income", "region_income", "region_age", "tld_list"))
    predictions = _written(SavedRun(spark, run_dir).predict(valid, lookups), "next_load", out_dir)
    write_predictions_csv(predictions, f"{out_dir}/next_load_csv")
    return predictions


def next_load_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the models on the log, unless ``out_dir`` has them, and score the next load."""
    chain = _chain(spark, folder, out_dir)
    chain.all_results()
    return score_next_load(spark, folder, chain.out_dir)


def mixup_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mixup rows of the full-variant age training set (scaled features, one-hot buckets)."""
    from visitlens.plans import models, training

    data = _chain(spark, folder).data("age", "full")
    classes = models.class_list(data.train, data.label)
    indexed = models.with_class_index(data.train, data.label, classes)
    return training.mixup_rows(indexed, len(classes))


def best_checkpoint_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out cross-entropy per fold and epoch of the full-variant gender model, and the
    epoch kept per fold."""
    from visitlens.plans import training

    chain = _chain(spark, folder)
    data = chain.data("gender", "full")
    n_features = data.catalog.count()
    return training.best_epochs(data.train, data.label, n_features, k=10,
                                model_dir=f"{chain.out_dir}/best_epoch_models")


# ---------------------------------------------------------------- ingestion and upkeep

def visits_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated visits from the delivered visit files, quarantine beside the table."""
    from visitlens.streaming import ingest

    out = work_dir(spark, "ingest")
    ingest.run_ingest(spark, f"{folder.rstrip('/')}/visits.parquet", f"{out}/table",
                      f"{out}/quarantine", f"{out}/checkpoint")
    return ingest.read_ingested(spark, f"{out}/table")


def quarantine_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the folder's ``visit_deliveries`` and count the rows set aside per day and reason.

    Deliveries that ``out_dir`` has already taken in are not read again."""
    from visitlens.streaming import ingest

    out = (out_dir or work_dir(spark, "quarantine")).rstrip("/")
    ingest.run_ingest(spark, f"{folder.rstrip('/')}/visit_deliveries.parquet", f"{out}/table",
                      f"{out}/quarantine", f"{out}/checkpoint")
    return ingest.quarantine_report(ingest.read_ingested(spark, f"{out}/table"), ingest.read_quarantine(spark, f"{out}/quarantine"))


def user_activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every load day of the log into a fresh activity table and read it."""
    from visitlens.streaming import activity

    out = work_dir(spark, "activity")
    activity.merge_days(_visits(spark, folder), out)
    return activity.activity_table(spark, out)
