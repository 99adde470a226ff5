"""Replay a mixed queue of requests so that each sees the effects of all earlier ones.

Processing the queue one request at a time would not scale, and is not needed:

- Order status only moves forward, so an order's history reduces to a few milestones: the requests
  that confirm, pay, ship or cancel it. These are derived from running totals per order (`orders`).
- Requests compete for stock only within a product, so products are folded in parallel (`stock`).
- A product's cost comes from its latest delivery and never affects validation (`purchases`).
- Submitted stock movements are never rejected, and only need a queue position (`submitted`).
- Journal entries are independent of everything else (`ledger`).

Orders and stock depend on each other: a shortfall puts an order on hold, and an order on hold does
not ship. Orders also compete for capped promotions. Orders and stock are therefore recomputed
alternately and incrementally until they converge (`settle`). A request depends only on earlier
ones, so each pass finalizes a longer prefix of the queue, and the fixed point is exactly the result
of applying the requests sequentially. The output rows are then derived from it (`effects`).
"""
