"""Jobs and analyses for the referral programme, composed from `operators`.

Every sub-package lists its queries in `__all__`. A query takes a SparkSession and a directory of Parquet tables, and
returns a DataFrame. Queries that can be expressed in SQL have a `.sql` file of the same name alongside them.
"""
