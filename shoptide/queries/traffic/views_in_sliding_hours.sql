-- Each stored view once for every hour-long window, ending on five minutes, that holds it.
SELECT *, unnest(range(first_end, first_end + 3600, 300)) AS window_end FROM {{stored_views}}
