from fleetsift.cli import main

main()
