SELECT endpoint_id, hostname, pending_reboot_since, days_pending FROM {reboot_audit}
