"""Parse the journey planner's XML responses to stop name searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, concat_ws, explode

from delaylens.functions.parsing import parse_number
from delaylens.functions.text import null_if_empty
from delaylens.sources.tables import repartition_for_parsing
from delaylens.sources.xml_records import XmlLayout, has_element

# Maps each search result column to its XML element path.
SEARCH_LAYOUT = XmlLayout(
    record="Planner/Response/ServiceDelivery/LocationDelivery/PlaceResult",
    fields={
        "stop_id": "Place/StopPlace/StopPlaceRef",
        "stop_name": "Place/StopPlace/StopPlaceName/Text",
        "modes": "Place/Mode/PtMode",
        "latitude": "Place/GeoPosition/Latitude",
        "longitude": "Place/GeoPosition/Longitude",
        "probability": "Probability",
        "complete": "Complete",
    },
)


def parse_searches(responses_df: DataFrame) -> DataFrame:
    """Return one row per search, with its results in ``records`` and any error in ``problem``."""
    return SEARCH_LAYOUT.parse(repartition_for_parsing(responses_df))


def extract_candidate_stops(searches_df: DataFrame) -> DataFrame:
    """Explode parsed searches into one row per stop result, excluding other places such as addresses."""
    hit = col("hit")
    text_columns = {
        name: SEARCH_LAYOUT.text(hit, name) for name in SEARCH_LAYOUT.fields
    }
    text_columns["modes"] = concat_ws(
        ", ", array_remove(SEARCH_LAYOUT.texts(hit, "modes"), "")
    )
    typed_columns = {
        **{
            name: null_if_empty(col(name))
            for name in ("stop_id", "stop_name", "complete")
        },
        **{
            name: parse_number(col(name))
            for name in ("latitude", "longitude", "probability")
        },
    }
    return (
        searches_df.select("search_id", "search_name", explode("records").alias("hit"))
        .filter(has_element(hit, "Place/StopPlace"))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .drop("hit")
    )


def failed_searches(searches_df: DataFrame) -> DataFrame:
    """Return the searches without a usable response, with the failure reason."""
    return searches_df.filter("problem IS NOT NULL").selectExpr(
        "search_id", "search_name", "problem AS reason"
    )
