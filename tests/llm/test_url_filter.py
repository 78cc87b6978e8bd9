import random

import pytest
from riskloom.llm.queries import URL_RULES, url_verdicts
from riskloom.llm.queries_sql import URL_VERDICTS
from riskloom.llm.url_filter import apply_url_rules
from riskloom.sources.tables import table_path
from tests.helpers import assert_matches_sql, get_physical_plan, table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_bare_hosts_prevents_blocklist_bypass(spark):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://someone@example.com.:8080/en/")])
    assert (
        apply_url_rules(pages, table(spark, RULES_SCHEMA, URL_RULES), bare_hosts=True)
        .first()
        .verdict
        == "block"
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://a.com/")])
    assert (
        apply_url_rules(pages.limit(0), table(spark, RULES_SCHEMA, URL_RULES)).collect()
        == []
    )
    assert apply_url_rules(pages, table(spark, RULES_SCHEMA, [])).first()[-2:] == (
        None,
        "allow",
    )
    with pytest.raises(Exception, match="verdict must be one of"):
        apply_url_rules(pages, table(spark, RULES_SCHEMA, [("maybe", "com", "/")]))


def test_query_matches_reference_sql_without_shuffle(spark, small_dir):
    result = url_verdicts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result)
    create_view_sql = f"CREATE VIEW pages AS FROM '{table_path(small_dir, 'pages')}'"
    assert_matches_sql(result, small_dir, f"{create_view_sql}; {URL_VERDICTS}")
