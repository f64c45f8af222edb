"""Test XML parsing of departure boards and stop searches against ElementTree."""

from collections import Counter
from pathlib import Path

import pytest

from delaylens.jobs import collection
from delaylens.schemas import DEPARTURE_SNAPSHOT_SCHEMA
from delaylens.storage.results import ResultStore
from tests import plain_parsers
from tests.builders import at, minutes, read_rows, write_tables
from tests.comparing import assert_same_rows, index_by_key, records

CALL_PATHS = {
    "stop_point_ref": "StopPointRef",
    "planned_platform": "PlannedQuay/Text",
    "estimated_platform": "EstimatedQuay/Text",
    "scheduled_departure": "ServiceDeparture/TimetabledTime",
    "estimated_departure": "ServiceDeparture/EstimatedTime",
}
SERVICE_PATHS = {
    "operating_day": "OperatingDayRef",
    "journey_ref": "JourneyRef",
    "transport_mode": "Mode/PtMode",
    "product_category": "ProductCategory/Name/Text",
    "public_code": "PublicCode",
    "line": "PublishedServiceName/Text",
    "train_number": "TrainNumber",
    "origin": "OriginText/Text",
    "destination": "DestinationText/Text",
    "cancelled": "Cancelled",
}


def build_response_xml(delivery_tag, *results):
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<Planner xmlns="urn:example:planner" xmlns:rt="urn:example:realtime">'
        f"<Response><rt:ServiceDelivery><{delivery_tag}>{''.join(results)}</{delivery_tag}></rt:ServiceDelivery></Response>"
        "</Planner>"
    )


def build_stop_event_response(*events):
    return build_response_xml(
        "StopEventDelivery",
        *(f"<StopEventResult>{event}</StopEventResult>" for event in events),
    )


def build_stop_event(
    service="<JourneyRef>J1</JourneyRef>", call="<rt:StopPointRef>P1</rt:StopPointRef>"
):
    return f"<StopEvent><ThisCall><CallAtStop>{call}</CallAtStop></ThisCall><Service>{service}</Service></StopEvent>"


def well_formed_variants(body, leaf_tag):
    """Return unusual but well-formed variants of ``body``, which must contain a ``leaf_tag`` element."""
    start_tag = f"<{leaf_tag}>"
    end_tag = f"</{leaf_tag}>"
    doctype = """<!DOCTYPE Planner [<!-- it's ] --><!ELEMENT Planner ANY><!ENTITY own "a]>b">]>"""
    return {
        "comment before the doctype": body.replace(
            "<Planner", "<!-- note --><!DOCTYPE Planner><Planner"
        ),
        "internal subset": body.replace("<Planner", f"{doctype}<Planner").replace(
            end_tag, f"&own;{end_tag}"
        ),
        "child after the text": body.replace(end_tag, f"<b>x</b>tail{end_tag}"),
        "child before the text": body.replace(start_tag, f"{start_tag}<b/>"),
        "prefix declared further in": body.replace(
            start_tag, f"<in:a xmlns:in='urn:in' in:b='c:d'><in:e/></in:a>{start_tag}"
        ),
        "colons in the text": body.replace(end_tag, f" see: this{end_tag}"),
    }


def malformed_variants(body, leaf_tag):
    """Return variants of ``body`` with unbound or out-of-scope namespace prefixes."""
    start_tag = f"<{leaf_tag}>"
    return {
        "unbound attribute prefix": body.replace(
            start_tag, f"<{leaf_tag} no:such='1'>"
        ),
        "prefix outside its scope": body.replace(
            start_tag, f"<a xmlns:in='urn:in'></a><in:b/>{start_tag}"
        ),
        "prefix after an empty element": body.replace(
            start_tag, f"<a xmlns:in='urn:in'/><in:b/>{start_tag}"
        ),
    }


# Synthetic response bodies covering edge cases and deliberately malformed XML.
DEFAULT_STOP_EVENT_RESPONSE = build_stop_event_response(build_stop_event())
EDGE_CASE_STOP_EVENT_RESPONSES = {
    **well_formed_variants(DEFAULT_STOP_EVENT_RESPONSE, "JourneyRef"),
    "repeats": build_stop_event_response(build_stop_event(), build_stop_event()),
    "no departures": build_stop_event_response(),
    "parts missing": build_stop_event_response(
        "",
        "<StopEvent/>",
        "<StopEvent><Service/></StopEvent>",
        build_stop_event("", ""),
        build_stop_event(),
    ),
    "first of several": build_stop_event_response(
        build_stop_event("<JourneyRef>1</JourneyRef><Other/><JourneyRef>2</JourneyRef>")
    ),
    "first is empty": build_stop_event_response(
        build_stop_event(
            "<JourneyRef/><JourneyRef>2</JourneyRef><Mode/><Mode><PtMode>bus</PtMode></Mode>"
        )
    ),
    "untrimmed": build_stop_event_response(
        build_stop_event(
            "<OriginText><Text xml:lang='de'> A &amp; B&#233;\n</Text></OriginText>"
        )
    ),
    "only blanks": build_stop_event_response(
        build_stop_event("<PublicCode> </PublicCode><TrainNumber>007</TrainNumber>")
    ),
    "character data": build_stop_event_response(
        build_stop_event("<JourneyRef>a<![CDATA[<b>]]>c</JourneyRef>")
    ),
    "flags": build_stop_event_response(
        *(
            build_stop_event(f"<Cancelled>{text}</Cancelled>")
            for text in (" TRUE ", "False", "1", "yes")
        )
    ),
    "comments": DEFAULT_STOP_EVENT_RESPONSE.replace(
        "<Service>", "<Service><!-- note -->"
    )
    + "\n<!-- end -->\n",
    "other prefix": DEFAULT_STOP_EVENT_RESPONSE.replace("rt:", "live:").replace(
        ":rt", ":live"
    ),
    "other document": "<html><body>Try again later</body></html>",
}
MALFORMED_STOP_EVENT_RESPONSES = {
    **malformed_variants(DEFAULT_STOP_EVENT_RESPONSE, "JourneyRef"),
    "cut off": DEFAULT_STOP_EVENT_RESPONSE[:-12],
    "text after the end": DEFAULT_STOP_EVENT_RESPONSE + "oops",
    "two documents": DEFAULT_STOP_EVENT_RESPONSE + "<Planner/>",
    "unbound prefix": DEFAULT_STOP_EVENT_RESPONSE.replace("xmlns:rt", "xmlns:other"),
    "unknown entity": build_stop_event_response(
        build_stop_event("<Other>&nbsp;</Other>")
    ),
    "tags crossed": build_stop_event_response(
        build_stop_event("<Other><a></b></Other>")
    ),
    "plain text": "Bad gateway",
    "empty": "",
    "no body": None,
}


@pytest.fixture(scope="module")
def board_data(sample, tmp_path_factory):
    """Write the sample stops and responses, adding each edge-case response as a separate batch."""
    stops = read_rows(sample, "stops")
    defaults = {
        "station_id": stops[0]["station_id"],
        "collection_timestamp": at("10:00"),
        "http_status": 200,
    }
    edge_cases = [
        *(
            {"batch_id": name, "body": body}
            for name, body in (
                EDGE_CASE_STOP_EVENT_RESPONSES | MALFORMED_STOP_EVENT_RESPONSES
            ).items()
        ),
        {
            "batch_id": "refused",
            "body": DEFAULT_STOP_EVENT_RESPONSE,
            "http_status": 503,
        },
        {"batch_id": "timed out", "body": None, "http_status": None},
        {
            "batch_id": "unlisted",
            "body": DEFAULT_STOP_EVENT_RESPONSE,
            "station_id": "nowhere",
        },
    ]
    responses = read_rows(sample, "board_responses")
    responses += [
        {**defaults, "request_id": -i, **row} for i, row in enumerate(edge_cases, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("boards"), board_responses=responses, stops=stops
    )


@pytest.fixture(scope="module")
def parsed(board_data):
    """Return (response, departures) pairs from the reference parser, with None departures for failed requests."""
    stops = {stop["station_id"]: stop for stop in read_rows(board_data, "stops")}

    def build_departure(response, call, service):
        raw_fields = {name: call.findtext(path) for name, path in CALL_PATHS.items()}
        raw_fields |= {
            name: service.findtext(path) for name, path in SERVICE_PATHS.items()
        }
        if raw_fields["cancelled"] in ("0", "1"):
            raw_fields["cancelled"] = None
        fields = plain_parsers.cast_record(
            raw_fields, {name: DEPARTURE_SNAPSHOT_SCHEMA[name] for name in raw_fields}
        )
        metadata = {
            name: response[name]
            for name in ("request_id", "batch_id", "collection_timestamp")
        }
        return metadata | stops[response["station_id"]] | fields

    def parse_departures(response):
        document = plain_parsers.parse_xml_response(response)
        if document is None or response["station_id"] not in stops:
            return None
        events = document.iterfind(
            "Response/ServiceDelivery/StopEventDelivery/StopEventResult/StopEvent"
        )
        call_service_pairs = (
            (event.find("ThisCall/CallAtStop"), event.find("Service"))
            for event in events
        )
        return [
            build_departure(response, *pair)
            for pair in call_service_pairs
            if None not in pair
        ]

    return [
        (response, parse_departures(response))
        for response in read_rows(board_data, "board_responses")
    ]


@pytest.fixture(scope="module")
def collected(spark, board_data, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("results"))
    departures_df = collection.collect_departure_snapshots(spark, board_data, out_dir)
    return departures_df, ResultStore(spark, out_dir).current("departure_snapshots")


def test_departures_match_element_tree(collected, parsed):
    departures_df, _ = collected
    expected = [row for _, departures in parsed for row in departures or []]
    assert_same_rows(
        departures_df.select("request_id", *DEPARTURE_SNAPSHOT_SCHEMA), expected
    )


def test_missing_estimate_yields_null_delay(collected):
    for row in records(collected[0]):
        scheduled = row["scheduled_departure"]
        estimated = row["estimated_departure"]
        assert row["has_realtime"] == (estimated is not None)
        assert row["predicted_delay_minutes"] == (
            scheduled and estimated and (estimated - scheduled) / minutes(1)
        )


def test_failed_requests_are_listed_with_their_reason(collected, parsed):
    failures = index_by_key(collected[1].read("failed_requests"), "request_id")
    assert set(failures) == {
        response["request_id"] for response, departures in parsed if departures is None
    }
    assert {
        row["batch_id"]: row["reason"]
        for row in failures.values()
        if row["request_id"] < 0
    } == {
        **dict.fromkeys(MALFORMED_STOP_EVENT_RESPONSES, "malformed XML"),
        "refused": "HTTP status 503",
        "timed out": "no response",
        "unlisted": "unknown stop",
    }


def test_writes_one_snapshot_per_nonempty_batch_and_reports_empty_batches(
    collected, parsed
):
    departures_df, release = collected
    batch_sizes = Counter(
        row["batch_id"] for _, departures in parsed for row in departures or []
    )
    paths = Path(release.folder.path).glob("snapshots/*/*.csv")
    snapshots = [plain_parsers.parse_csv(path.read_bytes()) for path in paths]
    assert all(header == departures_df.columns for header, _ in snapshots)
    assert sorted((rows[0]["batch_id"], len(rows)) for _, rows in snapshots) == sorted(
        batch_sizes.items()
    )
    empty_batch_ids = {response["batch_id"] for response, _ in parsed} - set(
        batch_sizes
    )
    assert (
        set(index_by_key(release.read("runs_without_rows"), "batch_id"))
        == empty_batch_ids
    )


def test_run_summary_counts_requests_and_rows(spark, board_data, parsed):
    counts, successful_stations = Counter(), set()
    for response, departures in parsed:
        batch_id = response["batch_id"]
        is_first_success = (
            bool(departures)
            and (batch_id, response["station_id"]) not in successful_stations
        )
        totals = {
            "requests": 1,
            "failed_requests": departures is None,
            "observations": len(departures or []),
        }
        for measure, n in (totals | {"successful_stations": is_first_success}).items():
            counts[batch_id, measure, "all"] += n
        for row in departures or []:
            successful_stations.add((batch_id, row["station_id"]))
            counts.update(
                [
                    (batch_id, "mode", row["transport_mode"] or "<missing>"),
                    (batch_id, "city", row["city"]),
                ]
            )
    summary = index_by_key(
        collection.collection_run_summary(spark, board_data),
        "batch_id",
        "measure",
        "label",
    )
    assert {key: row["n"] for key, row in summary.items()} == dict(counts)


def test_stop_searches_match_element_tree(spark, sample, tmp_path, out_dir):
    # Synthetic search results covering edge cases and deliberately malformed input.
    places = [
        "<StopPlace/>",
        "<Address><Name>Main Street 1</Name></Address>",
        "<StopPlace><StopPlaceRef> 7 </StopPlaceRef></StopPlace>"
        "<GeoPosition><rt:Latitude>47,5</rt:Latitude><rt:Longitude> 8.25 </rt:Longitude></GeoPosition>"
        "<Mode><PtMode>tram</PtMode></Mode><Mode/><Mode><PtMode>bus</PtMode></Mode><Mode><PtMode>tram</PtMode></Mode>",
    ]
    hits = (
        f"<PlaceResult><Place>{place}</Place><Probability>NaN</Probability></PlaceResult>"
        for place in places
    )
    body = build_response_xml("LocationDelivery", *hits, "<PlaceResult/>")
    edge_case = {
        "search_id": -1,
        "search_name": "odd",
        "http_status": 200,
        "body": body,
    }
    responses = [
        *read_rows(sample, "place_responses"),
        edge_case,
        edge_case | {"search_id": -2, "body": body[:-1]},
    ]
    variants = well_formed_variants(body, "StopPlaceRef") | malformed_variants(
        body, "StopPlaceRef"
    )
    variants["child in a mode"] = body.replace("bus<", "bus<b>x</b><")
    responses += [
        edge_case | {"search_id": -i, "body": text}
        for i, text in enumerate(variants.values(), 3)
    ]
    documents = {
        row["search_id"]: plain_parsers.parse_xml_response(row) for row in responses
    }
    expected = [
        {
            "search_id": row["search_id"],
            "search_name": row["search_name"],
            "stop_id": hit.findtext("Place/StopPlace/StopPlaceRef") or None,
            "stop_name": hit.findtext("Place/StopPlace/StopPlaceName/Text") or None,
            "modes": ", ".join(
                mode.text for mode in hit.iterfind("Place/Mode/PtMode") if mode.text
            ),
            "latitude": plain_parsers.number(
                hit.findtext("Place/GeoPosition/Latitude")
            ),
            "longitude": plain_parsers.number(
                hit.findtext("Place/GeoPosition/Longitude")
            ),
            "probability": plain_parsers.number(hit.findtext("Probability")),
            "complete": hit.findtext("Complete") or None,
        }
        for row in responses
        if documents[row["search_id"]] is not None
        for hit in documents[row["search_id"]].iter("PlaceResult")
        if hit.find("Place/StopPlace") is not None
    ]
    stops_df = collection.parse_stop_search(
        spark, write_tables(tmp_path, place_responses=responses), out_dir
    )
    assert_same_rows(stops_df, expected)
    failures = index_by_key(
        ResultStore(spark, out_dir).read("stop_search", "failed_searches"), "search_id"
    )
    assert set(failures) == {
        search_id for search_id, document in documents.items() if document is None
    }
