"""Airline booking analytics on Spark.

Customer accounts, premium discounts, airports, airlines, flights and tickets,
kept as Parquet tables. The library validates and numbers incoming records in
bulk, admits bookings against each flight's free seats, carries deletions
through related tables, keeps a refreshable snapshot of bookable flights and
reports on departures, arrivals, fares, discounts, passengers and seats.
"""

__version__ = "0.1.0"
