SELECT * FROM sync_applications WHERE product_hash IN (FROM patchable_installations)
