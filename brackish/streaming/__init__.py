"""Update tables incrementally as data arrives, using the same transformations as the batch jobs.

Providers send corrections and duplicates years late, and these rows must still be processed. No
query here uses a watermark, so state is kept on disk indefinitely and grows with the number of keys.
"""
