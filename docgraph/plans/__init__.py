"""Plans: named jobs that read a folder of message tables and return a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per name
(``meta_messages``, ``review_messages``, ``question_messages``, ``load_phases``,
``feed_commits``).
"""
