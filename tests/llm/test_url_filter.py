from feedtide.llm.queries import URL_VERDICTS_SQL, url_verdicts
from feedtide.llm.url_filter import apply_url_rules
from feedtide.operators import joins
from tests.llm.corpora import make_df, with_clashing_columns
from tests.support.compare import assert_same_rows, run_sql

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def test_rule_precedence_hash_collisions_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rules = [
        ("test", "/", "block"),
        ("Shop.test", "/en/", "allow"),
        ("shop.test", "/en/cart", "block"),
        ("a.shop.test", "/e", "block"),
        ("both.example", None, "allow"),
        ("both.example", "", "block"),
        (None, "/", "block"),
        ("example", "/", None),
    ]
    rules += [(f"host{n}.example", "/", "block") for n in range(2_000)]
    cases = [
        ("http://a.b.TEST/x?y#z", "a.b.test", "/x", "test/", "block"),
        ("http://shop.test/en/1", "shop.test", "/en/1", "shop.test/en/", "allow"),
        ("http://shop.test/en/1", "shop.test", "/en/1", "shop.test/en/", "allow"),
        ("http://shop.test/EN/1", "shop.test", "/EN/1", "test/", "block"),
        (
            "x://m.shop.test/en/carts",
            "m.shop.test",
            "/en/carts",
            "shop.test/en/cart",
            "block",
        ),
        ("x://a.shop.test/en/", "a.shop.test", "/en/", "a.shop.test/e", "block"),
        ("x://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
        ("x://latest/", "latest", "/", None, "allow"),
        ("x://shop.test?x://b/en/", "shop.test", "", None, "allow"),
        ("x://É.both.example", "É.both.example", "", "both.example", "block"),
        (
            "x://" + "a." * 9_000 + "test" + "/" * 9_000,
            "a." * 9_000 + "test",
            "/" * 9_000,
            "test/",
            "block",
        ),
        ("shop.test/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(
        make_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(
        pages, make_df(spark, rules, RULES_SCHEMA), prefix_bytes=1
    )
    result = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, result), key=repr) == sorted(cases, key=repr)


def test_empty_rules_and_empty_pages(spark):
    pages = make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    empty_rules = make_df(spark, [], RULES_SCHEMA)
    assert (
        apply_url_rules(pages, empty_rules, default="block").first().verdict == "block"
    )
    assert apply_url_rules(pages.limit(0), empty_rules).count() == 0


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        url_verdicts(spark, medium_data).toArrow(),
        run_sql(medium_data, URL_VERDICTS_SQL),
    )
