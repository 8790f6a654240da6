"""Title suggestions against reference SQL, and the order they promise."""

import pytest

from marquee.plans import text as PT
from oracle import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert assert_same(PT.title_autocomplete(spark, folder), PT.TITLE_AUTOCOMPLETE_SQL, folder, ["prefix", "rank"]) > 0


def test_a_longer_prefix_never_ranks_a_film_lower(spark, odd):
    ranks = {(r["prefix"], r["id"]): r["rank"] for r in PT.title_autocomplete(spark, odd).collect()}
    for (prefix, film), rank in ranks.items():
        shorter = ranks.get((prefix[:-1], film))
        assert shorter is None or rank <= shorter
