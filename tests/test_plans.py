"""Physical plans keep the properties that matter at scale."""


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_build_never_collapses_to_one_partition(spark, tables_dir):
    from pagestar.plans import staging

    text = plan(staging.build_star_facts(spark, tables_dir))
    assert "SinglePartition" not in text
    assert "MapInArrow" not in text and "BatchEvalPython" not in text


def test_log_jobs_do_not_read_page_bodies(spark, tables_dir):
    from pagestar.plans import crawl

    for job in (crawl.latest_fetch_per_url, crawl.blocked_runs, crawl.fetch_status_summary,
                crawl.route_fetches_by_status):
        text = plan(job(spark, tables_dir))
        assert "html" not in text, job.__name__


def test_extraction_parses_once_after_filtering(spark, tables_dir):
    from pagestar.operators import extract
    from pagestar.plans import crawl
    from pagestar.sources.tables import PAGE_FETCHES, read_table, site_catalog

    # The parse runs once, over the chosen pages; records and rejects read what it wrote.
    assert "MapInArrow" not in plan(crawl.extract_wide_table_records(spark, tables_dir))
    log, catalog = read_table(spark, tables_dir, PAGE_FETCHES), site_catalog(spark, tables_dir)
    text = plan(extract.parse_pages(log, catalog, ["wide_table"], list_pages=True))
    assert text.count("MapInArrow") == 1
    assert "BatchEvalPython" not in text
    # The layout and list-page filter runs before the Python stage.
    below = text.split("MapInArrow", 1)[1]
    assert "StartsWith" in below


def test_facts_are_not_shuffled_by_their_labels(spark, tables_dir):
    from pagestar.plans import staging

    text = plan(staging.build_star_facts(spark, tables_dir))
    assert text.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in text


def test_missing_detail_pages_have_keys_of_their_own(spark, tables_dir):
    from pagestar.operators import extract
    from pagestar.sources.tables import PAGE_FETCHES, read_table, site_catalog

    log, catalog = read_table(spark, tables_dir, PAGE_FETCHES), site_catalog(spark, tables_dir)
    text = plan(extract.list_detail_records(log, extract.parse_pages(log), catalog).records)
    assert "hashpartitioning(detail_fetch_id" not in text
