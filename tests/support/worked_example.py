"""A hand-calculated ledger with one customer per edge case of the payment term rule."""

from tests.support.rules import day, order

# A consecutive Tuesday and Wednesday, and two Fridays.
HOLIDAYS = [day("2011-06-14"), day("2011-06-15"), day("2011-06-24"), day("2013-05-03")]

LEDGER = [
    # Pays early, then early only because of the extended term, then late.
    order(1, 1, "2011-06-02", "2011-06-10", 14, "2011-06-16"),
    order(2, 1, "2011-07-05", "2011-07-22", 21, "2011-07-26", total=200),
    order(3, 1, "2011-10-04", "2011-10-28", 21, "2011-10-25", total=39),
    order(4, 1, "2012-01-10", "2012-01-24", 14, "2012-01-24"),
    # Pays on the due date, which does not qualify for the extended term.
    order(5, 2, "2011-06-02", "2011-06-16", 14, "2011-06-16"),
    order(6, 2, "2011-07-05", "2011-07-22", 14, "2011-07-19", total=200),
    order(7, 2, "2011-10-04", "2011-10-18", 14, "2011-10-18", total=600),
    # Qualifies with an unpaid order; the extended term then moves a due date into the next quarter.
    order(8, 3, "2011-05-31", None, 14, "2011-06-16"),
    order(9, 3, "2011-09-13", "2011-09-20", 21, "2011-10-04"),
    order(10, 3, "2011-10-04", "2011-10-18", 14, "2011-10-18"),
    # With the same dates on the standard term, the due date stays within the quarter.
    order(11, 4, "2011-09-13", "2011-09-20", 14, "2011-09-27"),
    order(12, 4, "2011-10-04", "2011-10-25", 21, "2011-10-25"),
    # A holiday makes the payment early, but there are no orders in the eligible quarter.
    order(13, 5, "2011-06-10", "2011-06-24", 14, "2011-06-27"),
    order(14, 5, "2011-10-04", "2011-10-18", 14, "2011-10-18"),
    # One order is due on the last day of a quarter; the next is placed the following day.
    order(15, 6, "2011-06-16", "2011-06-20", 14, "2011-06-30"),
    order(16, 6, "2011-07-01", "2011-07-22", 21, "2011-07-22"),
    # A weekend rolls the due date into the next quarter.
    order(17, 7, "2011-12-17", "2011-12-20", 14, "2012-01-02"),
    order(18, 7, "2012-01-10", None, 14, "2012-01-24"),
]
