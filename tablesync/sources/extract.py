"""Parallel, rate-bounded extraction of paged API responses.

``fetch_pages`` turns a table of requests into a table of raw response
pages.  Requests are spread over ``partitions`` tasks; each task follows the
paging chain of each of its requests (first page, then the next token the
transport hands back) and waits between calls so that it makes at most
``rate_per_task`` calls per second.  The request rate of the whole job is
therefore bounded by ``partitions * rate_per_task``.

A transport is any picklable callable ``(request: dict, token: str | None)
-> (http_status, body, next_token)``; ``next_token`` is None on the last
page.  It hides the paging style (link header, last id, continuation token,
next URL, page number, page plus session).  Answers that were recorded before
need no transport; ``tablesync.plans.chains`` puts them in order.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = ("request_id bigint, page_no int, http_status int, body string, next_token string, fetched_at timestamp, "
               "token string, attempts int")

Transport = Callable[[dict, "str | None"], "tuple[int, str, str | None]"]


def ship_by_value(module) -> None:
    """Let Python workers run ``module``'s code without having it installed:
    its functions and classes are pickled by value instead of by name."""
    cloudpickle.register_pickle_by_value(module)


def fetch_pages(requests: DataFrame, transport: Transport, partitions: int, rate_per_task: float | None = None,
                attempts: int = 3, buffer_bytes: int = 8 << 20) -> DataFrame:
    """Raw pages for every request.

    ``requests`` has ``request_id`` (bigint), ``request`` (JSON text of the
    request parameters) and optionally ``token``, where its chain begins.  A
    page that fails is asked for up to ``attempts`` times and then kept with its
    status; the chain goes on wherever the transport names the next page.  If it
    doesn't, the request is unfinished: its last page isn't 200, and its
    ``token`` resumes it.  A chain whose tokens repeat never ends and fails.
    Pages leave the task whenever ``buffer_bytes`` of them have come together.
    """
    ship_by_value(sys.modules[__name__])
    gap = 0.0 if not rate_per_task else 1.0 / float(rate_per_task)

    def run(batches: Iterator) -> Iterator:
        import datetime as dt

        import pandas as pd

        last, out, held = 0.0, [], 0
        names = ["request_id", "page_no", "http_status", "body", "next_token", "fetched_at", "token", "attempts"]
        for pdf in batches:
            for rid, req, token in zip(pdf["request_id"], pdf["request"], pdf["token"]):
                params = json.loads(req) if req else {}
                seen, page_no = set(), 0
                while page_no == 0 or token is not None:
                    if token in seen:
                        raise RuntimeError(f"request {rid} never ends: token {token!r} came again")
                    seen.add(token)
                    for attempt in range(1, attempts + 1):
                        wait = last + gap - time.monotonic()
                        if wait > 0:
                            time.sleep(wait)
                        last = time.monotonic()
                        status, body, following = transport(params, token)
                        if int(status) == 200:
                            break
                    out.append((int(rid), page_no, int(status), body, following, dt.datetime.now(dt.timezone.utc), token, attempt))
                    token, page_no, held = following, page_no + 1, held + len(body or "")
                    if held >= buffer_bytes:
                        yield pd.DataFrame(out, columns=names)
                        out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=names)

    start = F.col("token") if "token" in requests.columns else F.lit(None).cast("string")
    return requests.select("request_id", "request", start.alias("token")).repartition(partitions).mapInPandas(run, PAGE_SCHEMA)
