"""Every job with expected-result SQL is compared with DuckDB over the smallest
data folder and over the folder of odd rows (nulls, repeats, dirt)."""

import math

import duckdb
import pytest

from quoteworks.plans import feed_jobs, market_jobs, model_jobs, rating_jobs, series_jobs, split_jobs, warehouse_jobs

TABLES = ["daily_quotes", "quote_lines", "dividends", "ratings", "raters", "movies", "genres", "occupations"]

CASES = [
    (market_jobs.total_volume_report, market_jobs.TOTAL_VOLUME_SQL),
    (market_jobs.volume_ranking_report, market_jobs.VOLUME_RANKING_SQL),
    (market_jobs.advance_decline_report, market_jobs.ADVANCE_DECLINE_SQL),
    (market_jobs.open_range_report, market_jobs.OPEN_RANGE_SQL),
    (market_jobs.price_range_report, market_jobs.HIGH_RANGE_SQL),
    (market_jobs.advance_decline_by_symbol, market_jobs.ADVANCE_DECLINE_BY_SYMBOL_SQL),
    (market_jobs.quote_direction, market_jobs.QUOTE_DIRECTION_SQL),
    (market_jobs.all_price_ranges, market_jobs.ALL_PRICE_RANGES_SQL),
    (market_jobs.top_symbols_by_volume, market_jobs.TOP_SYMBOLS_SQL),
    (market_jobs.top_volume_days, market_jobs.TOP_VOLUME_DAYS_SQL),
    (market_jobs.exchange_volume_share, market_jobs.EXCHANGE_SHARE_SQL),
    (market_jobs.distinct_symbols_per_date, market_jobs.DISTINCT_SYMBOLS_SQL),
    (market_jobs.volume_by_weekday, market_jobs.VOLUME_BY_WEEKDAY_SQL),
    (market_jobs.volume_rollup, market_jobs.VOLUME_ROLLUP_SQL),
    (market_jobs.volume_cube_exchange_year, market_jobs.VOLUME_CUBE_SQL),
    (series_jobs.daily_returns, series_jobs.DAILY_RETURNS_SQL),
    (series_jobs.moving_average_close, series_jobs.MOVING_AVERAGE_SQL),
    (series_jobs.breadth_vs_prev_close, series_jobs.BREADTH_SQL),
    (series_jobs.advance_decline_line, series_jobs.AD_LINE_SQL),
    (series_jobs.return_volatility, series_jobs.VOLATILITY_SQL),
    (series_jobs.new_high_counts, series_jobs.NEW_HIGHS_SQL),
    (series_jobs.monthly_ohlc, series_jobs.MONTHLY_OHLC_SQL),
    (series_jobs.beta_to_benchmark, series_jobs.BETA_SQL),
    (series_jobs.rolling_beta_250, series_jobs.ROLLING_BETA_SQL),
    (series_jobs.total_return_series, series_jobs.TOTAL_RETURN_SQL),
    (series_jobs.missing_trading_days, series_jobs.MISSING_DAYS_SQL),
    (series_jobs.max_drawdown, series_jobs.DRAWDOWN_SQL),
    (series_jobs.dividend_event_study, series_jobs.EVENT_STUDY_SQL),
    (series_jobs.momentum_backtest, series_jobs.MOMENTUM_SQL),
    (series_jobs.market_index_levels, series_jobs.MARKET_INDEX_SQL),
    (series_jobs.symbol_coverage, series_jobs.SYMBOL_COVERAGE_SQL),
    (series_jobs.duplicate_quote_rows, series_jobs.DUPLICATE_ROWS_SQL),
    (series_jobs.quote_sanity_report, series_jobs.SANITY_SQL),
    (series_jobs.quote_clean_dedup, series_jobs.CLEAN_DEDUP_SQL),
    (series_jobs.symbol_case_variants, series_jobs.SYMBOL_VARIANTS_SQL),
    (series_jobs.dividend_yield, series_jobs.DIVIDEND_YIELD_SQL),
    (series_jobs.annual_dividend_totals, series_jobs.ANNUAL_DIVIDENDS_SQL),
    (series_jobs.dividends_without_quotes, series_jobs.DIVIDENDS_WITHOUT_QUOTES_SQL),
    (split_jobs.rating_ordinals, split_jobs.RATING_ORDINALS_SQL),
    (split_jobs.capped_holdout_split, split_jobs.CAPPED_HOLDOUT_SQL),
    (split_jobs.holdout_split_files, split_jobs.HOLDOUT_FILES_SQL),
    (split_jobs.kfold_split_files, split_jobs.KFOLD_FILES_SQL),
    (split_jobs.kfold_split_sizes, split_jobs.KFOLD_SIZES_SQL),
    (split_jobs.holdout_overlap_check, split_jobs.HOLDOUT_OVERLAP_SQL),
    (split_jobs.ratings_text_roundtrip, split_jobs.RATINGS_ROUNDTRIP_SQL),
    (rating_jobs.ratings_summary, rating_jobs.RATINGS_SUMMARY_SQL),
    (rating_jobs.movie_rating_stats, rating_jobs.MOVIE_STATS_SQL),
    (rating_jobs.top_rated_movies, rating_jobs.TOP_RATED_SQL),
    (rating_jobs.genre_rating_stats, rating_jobs.GENRE_STATS_SQL),
    (rating_jobs.occupation_rating_stats, rating_jobs.OCCUPATION_STATS_SQL),
    (rating_jobs.age_gender_cube, rating_jobs.AGE_GENDER_SQL),
    (rating_jobs.rating_histogram, rating_jobs.HISTOGRAM_SQL),
    (rating_jobs.latest_rating_per_pair, rating_jobs.LATEST_PAIR_SQL),
    (rating_jobs.user_activity_profile, rating_jobs.ACTIVITY_SQL),
    (rating_jobs.orphan_ratings, rating_jobs.ORPHAN_SQL),
    (rating_jobs.unrated_movies, rating_jobs.UNRATED_SQL),
    (rating_jobs.duplicate_titles, rating_jobs.DUPLICATE_TITLES_SQL),
    (rating_jobs.release_year_genre_counts, rating_jobs.RELEASE_YEAR_GENRE_SQL),
    (rating_jobs.user_genre_preferences, rating_jobs.GENRE_PREFERENCE_SQL),
    (rating_jobs.popular_movies_by_occupation, rating_jobs.POPULAR_BY_OCCUPATION_SQL),
    (rating_jobs.rater_profile_clean, rating_jobs.RATER_CLEAN_SQL),
    (rating_jobs.ratings_by_month, rating_jobs.RATINGS_BY_MONTH_SQL),
    (rating_jobs.rater_cohort_retention, rating_jobs.COHORT_SQL),
    (rating_jobs.rating_data_release, rating_jobs.RELEASE_SQL),
    (rating_jobs.rater_anonymised_release, rating_jobs.ANONYMISED_SQL),
    (rating_jobs.user_rating_zscores, rating_jobs.ZSCORES_SQL),
    (rating_jobs.rating_sessions, rating_jobs.SESSIONS_SQL),
    (rating_jobs.heavy_hitter_movies, rating_jobs.HEAVY_HITTERS_SQL),
    (model_jobs.item_mean_baseline_rmse, model_jobs.ITEM_MEAN_RMSE_SQL),
    (model_jobs.top_n_recommendations, model_jobs.TOP_N_SQL),
    (model_jobs.recommender_comparison, model_jobs.COMPARISON_SQL),
    (model_jobs.popular_item_similarity, model_jobs.SIMILARITY_SQL),
    (feed_jobs.ingest_quote_files, feed_jobs.INGEST_SQL),
    (feed_jobs.quote_line_rejects, feed_jobs.REJECTS_SQL),
    (feed_jobs.quote_upsert_merge, feed_jobs.UPSERT_SQL),
    (feed_jobs.quote_version_history, feed_jobs.VERSION_HISTORY_SQL),
    (feed_jobs.monthly_trade_restatements, feed_jobs.RESTATEMENTS_SQL),
    (feed_jobs.feed_quality_by_arrival_day, feed_jobs.FEED_QUALITY_SQL),
    (warehouse_jobs.warehouse_table_scan, warehouse_jobs.SCAN_SQL),
    (warehouse_jobs.warehouse_quotes_scan, warehouse_jobs.SCAN_SQL),
    (warehouse_jobs.sql_select_query, warehouse_jobs.SELECT_QUERY_SQL),
    (warehouse_jobs.sql_statement_execute, warehouse_jobs.BIG_MOVERS_SQL),
    (warehouse_jobs.bucketed_quotes_table, warehouse_jobs.SCAN_SQL),
    (warehouse_jobs.quotes_partitioned_export, warehouse_jobs.EXPORT_SQL),
]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # sums of large values differ in the last digits by the order of addition
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.14g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected = con.sql(sql)
    df = job(spark, data_dir)
    assert df.columns == expected.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)
    want = sorted((tuple(norm(x) for x in r) for r in expected.fetchall()), key=key)
    assert got == want
