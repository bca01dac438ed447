"""DataFrame-to-DataFrame steps over reviews, cases, API responses, crawls and tracker series."""
