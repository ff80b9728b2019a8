"""Physical plans: pushdown, pruning, no Python in the reports, no cartesian products."""

from __future__ import annotations

from cinelytics.plans import catalog, movie_stats, reports, usage
from cinelytics.sources.tables import TableSet


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_reads_two_columns_and_runs_without_python(spark, data_root):
    p = plan(reports.ranking_report(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<movie_id:string,rating:string>" in p or \
        "struct<movie_id:string,rating:string>" in p
    assert "Python" not in p and "CartesianProduct" not in p


def test_user_filter_reaches_both_scans(spark, data_root):
    p = plan(reports.user_activity_report(spark, f"{data_root}/sf0.01"))
    assert p.count("EqualTo(user_id,7)") == 2


def test_trend_and_menu_plans_have_no_cartesian_product(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for df in (reports.genre_trend_report(spark, tables), catalog.genre_trend_all_menu(spark, tables),
               movie_stats.genre_year_matrix(spark, tables), usage.user_sessions(spark, tables)):
        assert "CartesianProduct" not in plan(df)


def test_reports_do_not_depend_on_input_partitioning(spark, data_root):
    t = TableSet(spark, f"{data_root}/sf0.01")
    a = reports.movie_ranking(t.movies(), t.ratings()).collect()
    b = reports.movie_ranking(t.movies().repartition(7), t.ratings().repartition(13)).collect()
    assert a == b


def test_ranking_counts_add_up_to_joined_ratings(spark, data_root):
    from cinelytics.operators.relational import used_ratings

    t = TableSet(spark, f"{data_root}/sf0.01")
    total = reports.movie_ranking(t.movies(), t.ratings()).agg({"rating_count": "sum"}).first()[0]
    joined = used_ratings(t.ratings()).join(t.movies(), "movie_id").count()
    assert total == joined


def test_same_results_when_the_catalogue_is_too_big_to_broadcast(spark, data_root):
    from cinelytics.plans import quality

    tables = f"{data_root}/odd"
    queries = [reports.ranking_report, reports.user_activity_report, reports.genre_trend_report,
               movie_stats.user_genre_profile, quality.validate_ratings, catalog.genre_trend_all_menu]
    before = {q.__name__: sorted(map(tuple, q(spark, tables).collect()), key=str) for q in queries}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for q in queries:
            df = q(spark, tables)
            p = plan(df)
            if q is not catalog.genre_trend_all_menu:
                assert "BroadcastHashJoin" not in p
            assert sorted(map(tuple, df.collect()), key=str) == before[q.__name__]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
