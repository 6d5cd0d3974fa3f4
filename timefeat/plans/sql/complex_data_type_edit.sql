-- Nested request values edited: map entry set, inner array appended, struct field cleared.
SELECT request_id,
  map_from_entries(list_concat(list_filter(map_entries(string_map), lambda e: e.key != 'new_key'), [{'key': 'new_key', 'value': 'new_value'}])) AS output_string_map,
  list_append(two_dimensional_array, ['value']) AS output_two_dimensional_array,
  {'string_field': CAST(NULL AS VARCHAR), 'float64_field': simple_struct.float64_field} AS output_simple_struct
FROM scoring_requests
WHERE string_map IS NOT NULL AND two_dimensional_array IS NOT NULL AND simple_struct IS NOT NULL
