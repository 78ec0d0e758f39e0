"""pricewell: pricing and supply-chain analytics as Spark DataFrame jobs.

Order lines, production runs, freight lanes, inventory snapshots and
commodity prices go in; deal margins, cost to serve, price guidance,
inventory health, market trends, elasticities and optimal prices come out.

Layout:

* ``sources``   explicit schemas, table readers, validated loads and writers
* ``functions`` column expressions and the small numeric helpers used inside
  grouped Python stages
* ``operators`` DataFrame -> DataFrame building blocks, one module per domain
* ``plans``     named jobs of ``(spark, base_dir)`` that read the input tables
  and compose operators into a result
* ``streaming`` incremental refresh of the market index and the search index
"""

__version__ = "0.1.0"
