"""landfall: Spark jobs that turn raw deliveries into clean, traceable tables.

Three kinds of delivery are handled:

* daily stock-loan feeds (ZIP archives holding one CSV each), cleaned into a served
  table with calendar features plus a table of data-quality findings;
* research papers (ZIP archives of nested JSON), flattened to one row per author;
* news articles (XML), tagged with the companies they mention and enriched with
  tickers and IPO dates from lookup tables.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` helper, so
they compose with ``DataFrame.transform`` and leave planning to Catalyst.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
