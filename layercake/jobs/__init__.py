"""Ready-to-run jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw tables as Parquet
(``ods_category``, ``ods_user``, ``ods_product``, ``ods_order``,
``ods_landing``) and returns a DataFrame. Dates are keyword parameters.
"""
