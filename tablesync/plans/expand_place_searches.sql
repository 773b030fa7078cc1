-- Effective options of each place search: common defaults overlaid by the set's own options.
SELECT param_id, map_from_entries(
    list_filter([{'key': 'radius', 'value': '1000'}, {'key': 'language', 'value': 'en'}, {'key': 'max_results', 'value': '60'}],
                lambda e: NOT list_contains(map_keys(options), e.key))
    || map_entries(options)) AS effective_options
FROM sync_params WHERE source = 'maps' AND source_table = 'places'
