"""Reports implemented as DataFrame transformations.

All reports share the same argument conventions. ``ledger``, ``orders`` and ``lines`` must be
deduplicated, as stored tables are; for raw extracts see ``deduplicate_orders`` and
``distinct_lines``. ``products``, ``customers`` and ``territories`` may contain duplicate rows.
Business dates have no time component.
"""
