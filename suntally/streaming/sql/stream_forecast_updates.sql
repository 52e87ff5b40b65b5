SELECT * FROM {{overlay_updates}}
