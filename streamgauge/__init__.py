"""streamgauge: live-stream creator profiling on Spark.

From audience polls, banner-ad ticks, banner clicks and landed follower API
responses, the library builds one profile per creator and platform over a
trailing calendar month: typical and peak audience, airtime, share of airtime
with a banner up, clicks per active day, content mix, active hours, dayparts,
followers, and estimated impressions and cost.

Every step is a DataFrame transformation; nothing is collected to the driver.
"""

from streamgauge.config import AFREECA, DEFAULT_AS_OF, PLATFORMS, TWITCH, PlatformSpec, ProfileConfig

__all__ = ["AFREECA", "DEFAULT_AS_OF", "PLATFORMS", "TWITCH", "PlatformSpec", "ProfileConfig"]
