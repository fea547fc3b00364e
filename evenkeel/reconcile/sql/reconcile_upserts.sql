-- uses: planned_changes
SELECT * FROM planned_changes WHERE action <> 'delete'
