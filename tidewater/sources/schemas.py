"""Declared schemas of the input tables.

Reading with a declared schema avoids inference scans and makes a drifted file fail
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LISTINGS = _struct(
    ("id", _L), ("listing_url", _S), ("scrape_id", _L), ("last_scraped", _S), ("name", _S),
    ("description", _S), ("neighborhood_overview", _S), ("host_id", _L), ("host_url", _S),
    ("host_name", _S), ("host_since", _S), ("host_about", _S), ("host_response_time", _S),
    ("host_response_rate", _D), ("host_acceptance_rate", _D), ("host_is_superhost", _S),
    ("host_neighbourhood", _S), ("host_listings_count", _I), ("host_total_listings_count", _I),
    ("host_verifications", _S), ("host_has_profile_pic", _S), ("host_identity_verified", _S),
    ("neighbourhood", _S), ("neighbourhood_cleansed", _S), ("latitude", _D), ("longitude", _D),
    ("property_type", _S), ("room_type", _S), ("accommodates", _I), ("bathrooms_text", _S),
    ("beds", _I), ("price", _D), ("minimum_nights", _I), ("maximum_nights", _I),
    ("has_availability", _S), ("availability_60", _I), ("availability_365", _I),
    ("calendar_last_scraped", _S), ("number_of_reviews", _I), ("number_of_reviews_ltm", _I),
    ("number_of_reviews_l30d", _I), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("license", _S), ("instant_bookable", _S),
    ("calculated_host_listings_count", _I), ("calculated_host_listings_count_entire_homes", _I),
    ("calculated_host_listings_count_private_rooms", _I),
    ("calculated_host_listings_count_shared_rooms", _I), ("reviews_per_month", _D),
)

CALENDAR = _struct(
    ("listing_id", _L), ("date", _S), ("available", _S), ("price", _S), ("adjusted_price", _S),
    ("minimum_nights", _I), ("maximum_nights", _I),
)

REVIEWS = _struct(
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L), ("reviewer_name", _S),
    ("comments", _S),
)

NEIGHBOURHOODS = _struct(("neighbourhood_group", _S), ("neighbourhood", _S))

MESSAGES = _struct(("id", _L), ("message", _S), ("original", _S), ("genre", _S))

CATEGORIES = _struct(("id", _L), ("categories", _S))

MESSAGE_REQUESTS = _struct(
    ("request_id", _L), ("received_at", T.TimestampType()), ("query", _S), ("channel", _S),
)

WORDLISTS = _struct(("list_name", _S), ("word", _S), ("base", _S))

LEXICON = _struct(("token", _S), ("valence", _D))

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "reviews": REVIEWS,
    "neighbourhoods": NEIGHBOURHOODS,
    "messages": MESSAGES,
    "categories": CATEGORIES,
    "message_requests": MESSAGE_REQUESTS,
    "wordlists": WORDLISTS,
    "lexicon": LEXICON,
}
