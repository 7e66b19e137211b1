"""txnguard: card-fraud analytics on Spark.

Profiles labelled transaction exports, prepares features, trains and
compares a suite of binary classifiers, combines their answers by
majority and probability voting, and scores transaction tables and
request streams. An optional second opinion from a language model runs
through a client the caller supplies.

Sub-packages:

* ``sources``   - readers, writers, declared schemas, model bundles
* ``functions`` - column expressions (time parsing, JSON fields, rounding, text)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read a data folder and return a DataFrame
* ``streaming`` - Structured Streaming versions of the validation, scoring
  and reply-parsing jobs
"""

__version__ = "0.1.0"
