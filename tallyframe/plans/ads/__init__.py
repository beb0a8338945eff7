"""Ad clickstream analytics: traffic, click-through rate (CTR), revenue, tracking errors and per-ad features.

The input has one row per logged event. Unless a function says otherwise, strings are matched exactly, rows
are not deduplicated, and nulls form their own group.
"""
