"""askwell: question-and-answer corpus analytics on Spark.

The package turns a question feed and an answer feed into clean tables,
text features, a title-vector index and ranked search results, and reports
on tags and feed quality.  Every job is a function from DataFrames to
DataFrames built from Spark SQL expressions, so Catalyst plans and
distributes the work; Python runs only inside Arrow-batched tasks where a
vectorised matrix product is the right tool (nearest-neighbour scoring).

Layout:

* ``sources``   - declared schemas, strict readers and writers.
* ``functions`` - column expressions (HTML lead text, tokens, vectors,
  sentiment, tag lists) that stay inside the JVM.
* ``operators`` - DataFrame-to-DataFrame jobs (current versions, pairing,
  tag statistics, embedding, nearest neighbours, ranking, reports).
* ``plans``     - end-to-end jobs that read a data folder and return or
  write a result table.
* ``streaming`` - Structured Streaming versions of the jobs that must keep
  a result current while rows arrive.
"""

__version__ = "0.1.0"
