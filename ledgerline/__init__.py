"""ledgerline: retail-bank analytics and loan-default modelling on Apache Spark.

The library loads the eight bank tables (district, client, account, relationship,
card, loan, orderlist, trans), runs the customer and card reports, builds the
loan feature table, encodes and rebalances it (one-hot encoding, under-sampling,
over-sampling, SMOTE) and compares Spark ML classifiers on the results. Every
step is a DataFrame transformation, so Catalyst plans it and the cluster runs it.

Subpackages:

* ``sources``   -- declared schemas, table loading, CSV/JDBC/table readers and writers
* ``functions`` -- column expressions that decode the bank's codes
* ``operators`` -- reusable DataFrame operators: reports, profiles, encoding,
                   scaling, sampling, SMOTE, models and metrics
* ``plans``     -- whole jobs built from the operators: loan features, feature
                   build, model comparison, ingest and the full refresh
* ``streaming`` -- Structured Streaming versions of the transaction jobs
"""

__version__ = "0.1.0"
