"""Report text: departure-board lines and per-flight reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the board line and of the flight report, in English.
BOARD_FLIGHT = "Flight ID: "
BOARD_TYPE = ", Aircraft type: "
BOARD_SEATS = ", Seats: "
REPORT_HEADING = "Flight information:"
REPORT_TYPE = "Aircraft type: "
REPORT_SEATS = "Seats: "
REPORT_ARROW = " --> "
REPORT_NOT_FOUND = "No information found for flight ID "


def board_line(flight_id: Column, aircraft_type: Column, seats_free: Column) -> Column:
    """One labelled line per flight, such as ``Flight ID: 2, Aircraft type: Boeing 737, Seats: 219``.

    ``concat_ws`` skips a NULL part instead of nulling the whole line.
    """
    return F.concat_ws(
        "",
        F.lit(BOARD_FLIGHT), flight_id.cast("string"),
        F.lit(BOARD_TYPE), aircraft_type,
        F.lit(BOARD_SEATS), seats_free.cast("string"),
    )


def report_lines(flight_id: Column, found: Column, aircraft_type: Column, seats_free: Column,
                 departure_code: Column, arrival_code: Column) -> Column:
    """An array of the report lines of one looked-up flight."""
    found_lines = F.array(
        F.lit(REPORT_HEADING),
        F.concat_ws("", F.lit(REPORT_TYPE), aircraft_type),
        F.concat_ws("", F.lit(REPORT_SEATS), seats_free.cast("string")),
        F.concat_ws("", departure_code, F.lit(REPORT_ARROW), arrival_code),
    )
    missing_line = F.array(F.concat_ws("", F.lit(REPORT_NOT_FOUND), flight_id.cast("string")))
    return F.when(found, found_lines).otherwise(missing_line)
