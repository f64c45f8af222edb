"""Parse departure boards: the journey planner's XML responses for one stop at one point in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, transform, when

from delaylens.functions.parsing import parse_flag, parse_iso_time
from delaylens.functions.text import null_if_empty
from delaylens.operators.lookup import join_lookup
from delaylens.operators.reshape import with_columns_no_pushdown
from delaylens.schemas import DEPARTURE_SNAPSHOT_SCHEMA
from delaylens.sources.tables import repartition_for_parsing
from delaylens.sources.xml_records import XmlLayout, has_element

CALL_PATH = "StopEvent/ThisCall/CallAtStop"
SERVICE_PATH = "StopEvent/Service"

# Maps each departure column to its XML element path.
BOARD_LAYOUT = XmlLayout(
    record="Planner/Response/ServiceDelivery/StopEventDelivery/StopEventResult",
    fields={
        "stop_point_ref": f"{CALL_PATH}/StopPointRef",
        "operating_day": f"{SERVICE_PATH}/OperatingDayRef",
        "journey_ref": f"{SERVICE_PATH}/JourneyRef",
        "transport_mode": f"{SERVICE_PATH}/Mode/PtMode",
        "product_category": f"{SERVICE_PATH}/ProductCategory/Name/Text",
        "public_code": f"{SERVICE_PATH}/PublicCode",
        "line": f"{SERVICE_PATH}/PublishedServiceName/Text",
        "train_number": f"{SERVICE_PATH}/TrainNumber",
        "origin": f"{SERVICE_PATH}/OriginText/Text",
        "destination": f"{SERVICE_PATH}/DestinationText/Text",
        "planned_platform": f"{CALL_PATH}/PlannedQuay/Text",
        "estimated_platform": f"{CALL_PATH}/EstimatedQuay/Text",
        "scheduled_departure": f"{CALL_PATH}/ServiceDeparture/TimetabledTime",
        "estimated_departure": f"{CALL_PATH}/ServiceDeparture/EstimatedTime",
        "cancelled": f"{SERVICE_PATH}/Cancelled",
    },
)


def parse_boards(responses_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return one row per request with its stop, any error in ``problem``, and ``departures`` as string structs."""

    def is_departure(record: Column) -> Column:
        return has_element(record, CALL_PATH) & has_element(record, SERVICE_PATH)

    def extract_fields(record: Column) -> Column:
        return struct(
            *(
                BOARD_LAYOUT.text(record, name).alias(name)
                for name in BOARD_LAYOUT.fields
            )
        )

    boards_df = join_lookup(
        BOARD_LAYOUT.parse(repartition_for_parsing(responses_df)),
        stops_df,
        ["station_id"],
    )
    error_reason = coalesce("problem", when(col("city").isNull(), "unknown stop"))
    departures = when(
        error_reason.isNull(),
        transform(F.filter("records", is_departure), extract_fields),
    )
    columns = {"problem": error_reason, "departures": coalesce(departures, array())}
    return with_columns_no_pushdown(boards_df, columns).drop("records")


def extract_departures(boards_df: DataFrame) -> DataFrame:
    """Explode parsed boards into one row per departure, with ``request_id`` and the ``departure_snapshots`` schema."""
    typed_columns = {
        **{name: null_if_empty(col(name)) for name in BOARD_LAYOUT.fields},
        "scheduled_departure": parse_iso_time(col("scheduled_departure")),
        "estimated_departure": parse_iso_time(col("estimated_departure")),
        "cancelled": parse_flag(col("cancelled"), digits=False),
    }
    return (
        boards_df.select("*", inline("departures"))
        .withColumns(typed_columns)
        .select("request_id", *DEPARTURE_SNAPSHOT_SCHEMA)
    )
