-- uses: snapshot_fetch_manifest
SELECT snapshot_date, listing_rows FROM snapshot_fetch_manifest WHERE ok_pages > 0
