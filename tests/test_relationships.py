from dataclasses import replace

import pytest
from strainmap.plans import query_sql
from strainmap.plans import relationships as R
from strainmap.sources.tables import read_table

from conftest import sf_dir
from oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_query_relationships_matches_sql(spark, sf):
    assert_matches(R.query_relationships(spark, sf_dir(sf)), query_sql("query_relationships"),
                   sf_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_nearest_neighbours_matches_sql(spark, sf):
    assert_matches(R.nearest_neighbours(spark, sf_dir(sf)), query_sql("nearest_neighbours"),
                   sf_dir(sf))


def test_lookup_metadata_matches_sql(spark):
    assert_matches(R.lookup_metadata(spark, sf_dir("sf0.01")), query_sql("lookup_metadata"),
                   sf_dir("sf0.01"))
