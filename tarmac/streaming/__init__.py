"""Streaming jobs that incrementally process files arriving in an export folder.

Each run processes the available files and then stops; Spark's checkpoint tracks which files have
been processed. A feed's files must arrive in date order. Bookings may arrive any number of days
late and may be resent at any time, so no watermarks are used and state is kept in queryable tables.
"""
