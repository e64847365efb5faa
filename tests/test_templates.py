from logtide.operators.templates import with_templates
from logtide.plans.learning import mine_path_templates
from tests.support import make_df, query_archive, collect_as_dicts, rows

NAMES = [f"{first}{second}" for first in "ghijk" for second in "uvwxyz"]


def test_infers_route_templates_and_preserves_static_paths(spark):
    expected = {
        **{
            f"/shop/{a}/{b}.html": "/shop/{var}/{var}.html"
            for a in NAMES
            for b in NAMES
        },
        **{f"/users/{name}": "/users/{var}" for name in NAMES},
        **{
            f"/orders/{order_id}/items/7.png?size=2": "/orders/{var}/items/{var}.png"
            for order_id in ("12", "9e", "abc")
        },
        "/files/123e4567-e89b-12d3-a456-426614174000/": "/files/{var}/",
        **{
            path: path
            for path in (
                "/",
                "",
                "*",
                "//",
                "/users/me",
                "/api/v1/ping",
                "/feed",
                "/é/😀",
                "/x" * 3000,
            )
        },
    }
    paths = make_df(
        spark,
        "path string, hits bigint",
        [(path, 100 if path == "/users/me" else 1) for path in expected],
    )
    assert dict(rows(with_templates(paths), "path", "template")) == expected


def test_templates_cover_all_traffic_and_reduce_cardinality(spark, medium_archive):
    routes = collect_as_dicts(mine_path_templates(spark, medium_archive))
    ((distinct_path_count, total_hits),) = query_archive(
        medium_archive, "SELECT count(DISTINCT path), count(path) FROM access_events"
    )
    assert sum(route["paths"] for route in routes) == distinct_path_count
    assert sum(route["hits"] for route in routes) == total_hits
    assert len(routes) < 0.6 * distinct_path_count
