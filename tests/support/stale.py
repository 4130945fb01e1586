"""Generate random ledgers with arbitrary payment terms and due dates."""

from datetime import date, timedelta

from tests.support.rules import order


def generate_stale_ledger(rng, num_orders=400):
    """Generate 2011-2012 orders whose terms and due dates are wrong, null or correct by chance."""

    def random_date_or_none(start_date):
        return (
            None
            if rng.random() < 0.1
            else start_date + timedelta(days=rng.randint(12, 26))
        )

    orders = []
    for order_id in range(num_orders):
        order_date = date(2011, 1, 1) + timedelta(days=rng.randrange(730))
        paid_date = random_date_or_none(order_date)
        due_date = random_date_or_none(order_date)
        term = rng.choice([None, 14, 21])
        orders.append(
            order(order_id, rng.randrange(30), order_date, paid_date, term, due_date)
        )
    return orders
