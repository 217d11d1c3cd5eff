"""marquee: Spark jobs over a movie-rating catalogue and a social-post feed.

Batch jobs read the landed catalogue (``movies``), the rating log (``ratings``),
the raw post feed (``post_feed``) and language control lines (``control_lines``)
and compute genre statistics, top-k reports, windowed hashtag and language
counts and a control-driven language gate. The windowed post jobs and the gate
also run as Structured Streaming queries over the same code.

Layout:

* ``marquee.sources``   table, CSV and stream readers and the sinks.
* ``marquee.functions`` column expressions (genre tokens, post parsing,
  command parsing, rendering, time helpers).
* ``marquee.operators`` reusable DataFrame operators (top-k, windows,
  as-of carry-forward, latest-row collapse, connected components, sketches).
* ``marquee.plans``     the end-to-end jobs, one function per job.
* ``marquee.streaming`` streaming entry points and the stateful gate.
"""

__version__ = "0.1.0"
