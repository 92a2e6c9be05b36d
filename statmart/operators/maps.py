"""Parse GeoJSON features and join them to map statistics by exact name match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import DASHBOARD_YEARS, YearRange
from statmart.functions.arithmetic import bucketize
from statmart.functions.cells import leading_number, parse_leading_year, whole_number
from statmart.functions.json_text import (
    innermost_array_count,
    member_texts,
    to_cell_text,
)
from statmart.functions.labels import grouped, money_text
from statmart.functions.sql_text import let_binding
from statmart.operators.documents import (
    explode_block_records,
    validate_documents,
    find_records,
    record_blocks,
)
from statmart.operators.gdp import first_gdp_rows, with_gdp_name
from statmart.operators.joins import join_lookup
from statmart.operators.shaping import first_or_last

NO_DATA = "No data"


def geojson_features(documents: DataFrame) -> DataFrame:
    """Return one row per feature in each valid document, preserving the raw coordinate text.

    Only the JSON paths needed for these columns are parsed, so unrelated fields cannot affect the result.
    """
    parsed = _named_features(documents).selectExpr(
        "*", f"{member_texts('feature.geometry')} AS geometry"
    )
    return parsed.selectExpr(
        "* EXCEPT (feature, geometry)",
        f"{to_cell_text('geometry.type')} AS geometry_type",
        "nullif(geometry.coordinates, 'null') AS coordinates",
    )


def feature_names(documents: DataFrame) -> DataFrame:
    """Return only the ``document_id``, ``feature_no`` and ``name`` columns of `geojson_features`."""
    return _named_features(documents).drop("feature")


def with_point_count(features: DataFrame) -> DataFrame:
    """Add ``point_count``, the number of non-empty innermost arrays in the coordinates."""
    return features.selectExpr(
        "*", f"ifnull({innermost_array_count('coordinates')}, 0) AS point_count"
    )


def map_layer(
    features: DataFrame, arrivals: DataFrame, span: YearRange = DASHBOARD_YEARS
) -> DataFrame:
    """Return ``value`` and ``colour_class`` for every feature and year. Both are null if data is missing."""
    feature_keys = ["document_id", "feature_no"]
    names = features.select(*feature_keys, "name")
    joined = join_lookup(
        names,
        _values_by_year(arrivals, span),
        ["name"],
        spread_by=feature_keys,
        costly=True,
    )
    layer = _explode_years(joined, span).withColumn("colour_class", bucketize("value"))
    return layer.select(*feature_keys, "year", "name", "value", "colour_class")


def map_tooltips(
    features: DataFrame,
    arrivals: DataFrame,
    gdp_feed: DataFrame,
    lookup: DataFrame,
    span: YearRange = DASHBOARD_YEARS,
) -> DataFrame:
    """Build the arrivals and GDP tooltip text for every feature name and year."""
    names = features.filter("name IS NOT NULL").select("name").distinct()
    joined = with_gdp_name(
        names.join(_values_by_year(arrivals, span), "name", "left"), lookup, "name"
    )
    yearly_gdp = first_gdp_rows(gdp_feed, span, gdp=whole_number("gdp")).withColumn(
        "gdp_text", money_text("gdp")
    )
    return (
        _explode_years(joined, span)
        .join(yearly_gdp, ["gdp_name", "year"], "left")
        .withColumn("migration_text", F.when(F.expr("value != 0"), grouped("value")))
        .fillna(NO_DATA, ["migration_text", "gdp_text"])
        .select("name", "year", "gdp_name", "migration_text", "gdp_text")
    )


def _named_features(documents: DataFrame) -> DataFrame:
    extracted = find_records(
        validate_documents(documents), envelope="'features'", unwrap="false"
    )
    features = explode_block_records(
        record_blocks(extracted).filter("NOT is_whole")
    ).selectExpr(
        "document_id",
        "record_no AS feature_no",
        f"{member_texts('element')} AS feature",
    )
    name_expr = let_binding(
        f"{member_texts('feature.properties')}['name']", "name", to_cell_text("name")
    )
    return features.selectExpr("*", f"{name_expr} AS name")


def _values_by_year(arrivals: DataFrame, span: YearRange) -> DataFrame:
    """Aggregate each year's last value into one array per name, so each feature is joined only once."""
    parsed = arrivals.withColumns(
        {"year": parse_leading_year("year"), "value": leading_number("estimate")}
    )
    values = F.array(
        *(first_or_last("value", "last", f"year = {year}") for year in span.years)
    )
    return parsed.groupBy(F.expr("country AS name")).agg(values.alias("values"))


def _explode_years(df: DataFrame, span: YearRange) -> DataFrame:
    exploded = df.selectExpr(
        "*", f"explode(sequence({span.first}, {span.last})) AS year"
    )
    return exploded.selectExpr(
        "* EXCEPT (values)", f"values[year - {span.first}] AS value"
    )
