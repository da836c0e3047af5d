"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state, keyed by job name.

Each statement sits beside its job's code; this module gathers them. Tests run each
statement over the same tables, registered as views under their names, and compare
it with the job's result.
"""

from rowkeep.plans import admin, books, students

ORACLE_SQL: dict[str, str] = {
    "book_catalog_listing": books.BOOK_CATALOG_LISTING_SQL,
    "book_key_lookup": books.BOOK_KEY_LOOKUP_SQL,
    "student_roster_listing": students.STUDENT_ROSTER_LISTING_SQL,
    "student_delete_batch": students.STUDENT_DELETE_BATCH_SQL,
    "student_retrieve_batch": students.STUDENT_RETRIEVE_BATCH_SQL,
    "student_admin_page": students.STUDENT_ADMIN_PAGE_SQL,
    "admin_recent_actions": admin.ADMIN_RECENT_ACTIONS_SQL,
    "admin_activity_daily": admin.ADMIN_ACTIVITY_DAILY_SQL,
}
